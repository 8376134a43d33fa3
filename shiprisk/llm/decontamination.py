"""Find test items in documents, word for word or with a few edits.

An item with an error budget of k edits is split into k + 1 pieces.  A passage
within the budget has at least one piece unharmed, so an exact search for all
pieces at once (Aho-Corasick) finds every candidate; Myers' bit-parallel edit
distance then decides.  Items and texts are compared as lower-case words, with
anything between two words counted as one blank.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_right
from collections import defaultdict
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiprisk.llm.batches import add_text_columns
from shiprisk.session import work_root

BETWEEN_WORDS = re.compile(r"[\W_]+")
WORD = re.compile(r"[^\W_]+")


class Match(NamedTuple):
    item: int
    errors: int
    start: int
    end: int


def plain(text: str) -> str:
    """Lower-case words of a text with single blanks between them."""
    return BETWEEN_WORDS.sub(" ", text).lower().strip()


def closest(item: str, masks: dict[str, int], text: str) -> tuple[int, int]:
    """Fewest edits that turn the item into some part of ``text``, and where the first such part ends."""
    m = len(item)
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, score = full, 0, m
    best, end = m, 0
    for i, c in enumerate(text, 1):
        same = masks.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise = down | (full & ~(diagonal | up))
        fall = up & diagonal
        if rise & top:
            score += 1
        elif fall & top:
            score -= 1
        rise, fall = (rise << 1) & full, (fall << 1) & full
        vertical = same | down
        up = fall | (full & ~(vertical | rise))
        down = rise & vertical
        if score < best:
            best, end = score, i
    return best, end


class ItemFinder:
    """Search texts for a list of items."""

    def __init__(self, items: list[str], error_rate: float, min_chars: int) -> None:
        self.items = [plain(t) for t in items]
        self.min_chars = min_chars
        self.budgets = [int(len(t) * error_rate) if len(t) >= min_chars else 0 for t in self.items]
        self.masks: dict[int, dict[str, int]] = {}
        pieces = defaultdict(list)
        for n, (item, budget) in enumerate(zip(self.items, self.budgets, strict=True)):
            if item:
                cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    pieces[item[a:b]].append((n, b))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, owners)
        if pieces:
            self.automaton.make_automaton()

    def __call__(self, text: str) -> list[Match]:
        """Best match of every item that the text holds, by item."""
        if not len(self.automaton):
            return []
        own = plain(text)
        starts = defaultdict(set)
        for last, owners in self.automaton.iter(own):
            for n, offset in owners:
                if len(self.items[n]) >= self.min_chars or not starts[n]:  # of a short item, one place will do
                    starts[n].add(last + 1 - offset)
        found = []
        for n in sorted(starts):
            if hit := self.verify(n, own, sorted(starts[n])):
                found.append(hit)
        if found:
            # back to positions in the text itself: where each word stands in both
            at, firsts, begins, ends = 0, array("q"), array("q"), array("q")
            for m in WORD.finditer(text):
                firsts.append(at)
                begins.append(m.start())
                ends.append(m.end())
                at += len(m[0].lower()) + 1
            found = [Match(h.item, h.errors, begins[bisect_right(firsts, h.start) - 1],
                           ends[bisect_right(firsts, max(h.start, h.end - 1)) - 1]) for h in found]
        return found

    def verify(self, n: int, text: str, starts: list[int]) -> Match | None:
        item, budget = self.items[n], self.budgets[n]
        if len(item) < self.min_chars:  # whole words only
            at = f" {text} ".find(f" {item} ")
            return Match(n, 0, at, at + len(item)) if at >= 0 else None
        if (at := text.find(item, max(0, starts[0]))) >= 0:
            return Match(n, 0, at, at + len(item))
        if not budget:
            return None
        if n not in self.masks:
            masks = self.masks[n] = defaultdict(int)
            for i, c in enumerate(item):
                masks[c] |= 1 << i
        best = None
        low = high = None
        for start in [*starts, None]:
            if start is not None and low is not None and start - budget <= high:
                high = start + len(item) + budget
                continue
            if low is not None:
                low = max(0, low)
                errors, end = closest(item, self.masks[n], text[low:high])
                if errors <= budget and (best is None or errors < best.errors):
                    best = Match(n, errors, max(0, low + end - len(item)), low + end)
            if start is not None:
                low, high = start - budget, start + len(item) + budget
        return best


def find_items(docs: DataFrame, items: DataFrame, error_rate: float = 0.05, min_chars: int = 40,
               text_column: str = "text", item_id: str = "item_id", item_text: str = "text",
               matches_column: str = "matches", block_chars: int = 2_000_000) -> DataFrame:
    """Add to each document the test items found anywhere in its whole text.

    ``matches`` is an array of ``item_id``, ``errors`` (edits against the item),
    ``start``, ``end`` (code points of the passage, whole words, within the
    edits exact) and ``single_word``, one entry per item, its best match.  An item
    may differ in ``error_rate`` of its characters.  Items under ``min_chars``
    characters are found word for word only; a hit of an item of a single word says
    little, so it is marked.  Items that are null or have no word are never found.
    Repeated items are each reported.  A null text holds none, and a column with
    the name of the new one is replaced.

    Items go to the executors in blocks of about ``block_chars`` characters.  The
    documents are landed after each block but the last, so more items mean more
    passes over the documents, not more memory.
    """
    listed = items.select(F.col(item_id).alias("item_id"), F.col(item_text).cast("string").alias("text")) \
        .where(F.length("text") > 0)
    total = listed.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = total // block_chars + 1
    kind = T.ArrayType(T.StructType([T.StructField("item_id", listed.schema["item_id"].dataType),
                                     T.StructField("errors", T.IntegerType()),
                                     T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                                     T.StructField("single_word", T.BooleanType())]))
    kept = [c for c in docs.columns if c != matches_column]
    found = docs.select(*[docs[c] for c in kept], F.array().cast(kind).alias(matches_column))
    for block in range(n_blocks):
        rows = listed.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        name = f"__matches_{block}"

        def prepare(ids=[r.item_id for r in rows], texts=[r.text for r in rows]):
            finder = ItemFinder(texts, error_rate, min_chars)

            def compute(batch: list[str]) -> list:
                return [[[{"item_id": ids[m.item], "errors": m.errors, "start": m.start, "end": m.end,
                           "single_word": " " not in finder.items[m.item]} for m in finder(text)] for text in batch]]

            return compute

        found = add_text_columns(found, text_column, [T.StructField(name, kind)], prepare)
        found = found.withColumn(matches_column, F.concat(matches_column, name)).drop(name)
        if block < n_blocks - 1:
            work_root(docs.sparkSession)
            found = found.checkpoint(eager=True)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, single_words: bool = False, **options) -> DataFrame:
    """The documents that hold none of the test items; options as for :func:`find_items`.

    Items of a single word count only with ``single_words``."""
    found = find_items(docs, items, matches_column="__matches", **options)
    counts = F.exists("__matches", lambda m: F.lit(single_words) | ~m["single_word"])
    return found.where(~counts).select(*docs.columns)

"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two places into a prefix, a middle and a suffix, and written
with the middle last, each part behind a marker of its own.  Places are known in
bytes or in characters, and most characters are one byte long.  So only the
others are recorded: where they stand, and how many bytes too many they have.
A binary search in this sparse index turns one kind of place into the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiprisk.llm.batches import IS_SEPARATOR
from shiprisk.llm.raw_texts import byte_slices, text_bytes

SLICE_BYTES = 2_000_000  # texts that are handled at once, unless a single one is longer


class Markers(NamedTuple):
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class WideCharacters:
    """Index of the characters of UTF-8 data that have more than one byte."""

    def __init__(self, data: np.ndarray) -> None:
        self.at = np.flatnonzero(data >= 0xC0)  # first bytes; those that follow are smaller
        lead = data[self.at]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(excess)])
        self.character_at = self.at - self.excess[:-1]

    def characters(self, places: np.ndarray) -> np.ndarray:
        """Characters before each place that is given in bytes (the start of a character, or the end)."""
        return places - self.excess[np.searchsorted(self.at, places)]

    def bytes(self, places: np.ndarray) -> np.ndarray:
        """Bytes before each place that is given in characters."""
        return places + self.excess[np.searchsorted(self.character_at, places)]


def word_ends(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word of the texts ends; the first word of each text, and the end; whether a text ends in blanks."""
    blank = IS_SEPARATOR[data]
    last = np.append(blank[1:], True)
    filled = bounds[1:] > bounds[:-1]
    last[bounds[1:][filled] - 1] = True
    ends = np.flatnonzero(~blank & last) + 1
    trailing = np.zeros(len(filled), bool)
    trailing[filled] = blank[bounds[1:][filled] - 1]
    return ends, np.searchsorted(ends, bounds, "right"), trailing


def draw(seed: int, id_column: str) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and a row's id only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80,
                   by: str = "word", markers: Markers = Markers(), id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Add to every document its whole text with the middle last.

    * ``output``: the rearranged text, or the text itself where ``form`` is ``plain``;
    * ``form``: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``;
    * ``n``: units of the text, between which it may be cut: with ``by="word"`` words with the
      blanks before them, and blanks at the end; with ``by="character"`` characters;
    * ``prefix_chars``, ``middle_chars``: characters of these parts, null if plain.

    About ``percent`` of the texts are rearranged, ``suffix_first_percent`` of
    these as ``spm``.  Both, and the cuts, follow from the seed and the id alone,
    so equal ids are treated alike and a null id is one more id.  A null text
    counts as empty; empty texts and those that hold a marker stay plain.
    Columns of these names are replaced; rows stay as they are, repeated ones too.
    """
    if by not in ("word", "character"):
        raise ValueError("by is word or character")
    fields = [T.StructField("n", T.LongType()), T.StructField("form", T.StringType()),
              T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
              T.StructField("output", T.StringType())]
    kept = [f for f in docs.schema.fields if f.name not in {g.name for g in fields}]
    names = [f.name for f in kept + fields]
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    # texts with a marker are told apart before they leave the JVM
    marked = F.lit(False)
    for m in markers:
        marked = marked | F.contains(text, F.lit(m))
    a, b, c, d = draw(seed, id_column)
    plain = marked | (text == "") | (c % 100 >= percent)
    source = docs.select(*[docs[f.name] for f in kept], text.alias("__text"), a.alias("__a"), b.alias("__b"),
                         plain.alias("__plain"), (d % 100 < suffix_first_percent).alias("__suffix_first"))
    head, tail, last = (m.encode() for m in markers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, len(kept), SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *rearrange(*part.columns[len(kept):])],
                                                 names=names)

    def rearrange(texts: pa.Array, first: pa.Array, second: pa.Array, plain: pa.Array,
                  suffix_first: pa.Array) -> list[pa.Array]:
        data, bounds = text_bytes(texts)
        begin, end = bounds[:-1], bounds[1:]
        wide = WideCharacters(data)
        if by == "word":
            ends, own, trailing = word_ends(data, bounds)
            words = np.diff(own)
            n = words + trailing
        else:
            starts = wide.characters(bounds)
            n = np.diff(starts)
        draws = [c.to_numpy() % (n + 1) for c in (first, second)]

        def place(unit: np.ndarray) -> np.ndarray:
            """Where so many units of each text end, in bytes."""
            if by == "character":
                return wide.bytes(starts[:-1] + unit)
            at = np.append(ends, 0)[np.minimum(own[:-1] + unit - 1, len(ends))]
            return np.where(unit == 0, begin, np.where(unit > words, end, at))

        low, high = place(np.minimum(*draws)), place(np.maximum(*draws))
        is_plain, turned = plain.to_numpy(zero_copy_only=False), suffix_first.to_numpy(zero_copy_only=False)
        raw, out = data.tobytes(), []
        for i, x, y, j, whole, turn in zip(*(v.tolist() for v in (begin, low, high, end, is_plain, turned)), strict=True):
            if whole:
                out.append(raw[i:j])
            elif turn:
                out.append(b"".join((tail, raw[y:j], head, raw[i:x], last, raw[x:y])))
            else:
                out.append(b"".join((head, raw[i:x], tail, raw[y:j], last, raw[x:y])))
        first_cut, second_cut = wide.characters(low), wide.characters(high)
        forms = np.where(is_plain, "plain", np.where(turned, "spm", "psm"))
        return [pa.array(n), pa.array(forms.tolist(), pa.string()),
                pa.array(first_cut - wide.characters(begin), mask=is_plain), pa.array(second_cut - first_cut, mask=is_plain),
                pa.array(out, pa.binary()).view(pa.string())]

    return source.mapInArrow(run, T.StructType(kept + fields))


def restore(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that :func:`fill_in_middle` rearranged, from its output and form alone."""
    def between(start: str, end: str | None) -> Column:
        """What follows one marker, up to the next; a rearranged text holds each of them once."""
        at = F.locate(start, output) + len(start)
        size = F.length(output) if end is None else F.locate(end, output) - at
        return F.substring(output, at, size)

    psm = F.concat(between(markers.prefix, markers.suffix), between(markers.middle, None),
                   between(markers.suffix, markers.middle))
    spm = F.concat(between(markers.prefix, markers.middle), between(markers.middle, None),
                   between(markers.suffix, markers.prefix))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)

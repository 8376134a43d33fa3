"""Measure documents and reject bad ones with a cascade of rules.

The first rule that holds rejects a document, and no later one is evaluated for
it.  Rules are therefore put in the order of rejected documents per time spent,
both estimated on a sample; the order changes the speed only, never a verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.llm.expressions import let, text_or_empty

BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 5
Measures = Callable[[str], Column]  # the measure of a name


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Measures], Column]


# thresholds leave ordinary prose a wide margin
RULES = (
    Rule("symbols", lambda m: 10 * m("n_symbols") > m("word_chars")),
    Rule("repeated_lines", lambda m: 10 * m("n_dup_lines") > 3 * m("n_lines")),
    Rule("word_length", lambda m: ~m("word_chars").between(2 * m("n_words"), 20 * m("n_words"))),
    Rule("shouting", lambda m: 2 * m("n_capitals") > m("word_chars")),
    Rule("exclamations", lambda m: 5 * m("n_marks") > m("word_chars")),
)


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of five which the text has at least twice."""
    def windows(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, 1, F.size(hashes) - WINDOW + 1), lambda h, i: F.xxhash64(
            h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))

    def covered(starts: Column) -> Column:
        return F.aggregate(F.transform(starts, lambda s, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)

    def repeats(sorted_: Column) -> Column:
        same = lambda w, i: F.coalesce(F.get(sorted_, i)["h"] == w["h"], F.lit(False))
        twice = F.filter(sorted_, lambda w, i: same(w, i + 1) | same(w, i - 1))
        return let(F.array_sort(F.transform(twice, lambda w: w["i"])), covered)

    def count(found: Column) -> Column:
        placed = F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(found)) < F.size(found), let(F.array_sort(placed), repeats)) \
            .otherwise(F.lit(0))

    return F.when(F.size(words) > WINDOW, let(
        let(F.transform(words, lambda w: F.xxhash64(w)), windows), count)).otherwise(F.lit(0))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


def repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own)))


OF_WORDS = {
    "n_words": F.size,
    "word_chars": lambda words: F.length(F.array_join(words, "")),
    "n_repeat_words": repeated_words,
}
OF_TEXT = {
    "n_symbols": lambda text: F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", "")),
    "n_dup_lines": repeated_lines,
    "n_lines": lambda text: F.size(F.split(text, "\n")),
    "n_capitals": lambda text: F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")),
    "n_marks": lambda text: F.length(F.regexp_replace(text, "[^!?]+", "")),
}
MEASURED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def from_text(text: Column, known: Sequence[str] = ()) -> Measures:
    """Measures that are computed where they are used; those of ``known`` names are columns already."""
    def measure_of(name: str) -> Column:
        if name in known:
            return F.col(name)
        return OF_TEXT[name](text) if name in OF_TEXT else OF_WORDS[name](words_of(text))

    return measure_of


def measure(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the measures of every whole text.

    ``n_words`` (runs without blanks, tabs and line breaks), ``word_chars`` (code
    points in them), ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (lines
    with a word that equal an earlier one) and ``n_repeat_words`` (words in a
    window of five words that occurs at least twice).  All are 0 for null and
    empty texts.  Columns of these names are replaced.
    """
    text = text_or_empty(text_column)
    found = let(words_of(text), lambda words: F.struct(*[
        (OF_WORDS[name](words) if name in OF_WORDS else OF_TEXT[name](text)).cast("long").alias(name) for name in MEASURED]))
    # a generator computes the measures once, whatever uses them later
    return docs.select(*[docs[c] for c in docs.columns if c not in MEASURED], F.inline(F.array(found)))


def order_rules(sample: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text", known: Sequence[str] = (),
                repeats: int = 10) -> list[Rule]:
    """Rules by rejected documents per second, as seen on a sample of some thousand documents.

    Each rule runs ``repeats`` times on every text, so that its own time stands
    out; the time of a run without a rule is taken off.
    """
    sample = sample.persist()
    measures = from_text(text_or_empty(text_column), known)

    def run(condition: Column) -> tuple[int, float]:
        again = F.filter(F.sequence(F.lit(1), F.lit(repeats)), lambda i: condition & (i > 0))
        rejected = sample.agg(F.count_if(F.size(again) > 0))
        rejected.first()  # compiles the code
        began = time.perf_counter()
        return rejected.first()[0], time.perf_counter() - began

    idle = run(text_or_empty(text_column) == "-")[1]
    worth = {}
    for rule in rules:
        rejected, seconds = run(rule.rejects(measures))
        worth[rule] = (rejected + 0.5) / max(seconds - idle, 1e-3)
    sample.unpersist()
    return sorted(rules, key=worth.get, reverse=True)


def first_rejection(order: Sequence[Rule], measures: Measures, rules: Sequence[Rule] = RULES) -> Column:
    """Name of the rule that rejects a document; null if none does.

    Rules are tried in the given order up to the first that holds.  If several
    hold, the name is the first of ``rules``, whatever the order.
    """
    name = reduce(lambda rest, rule: F.when(rule.rejects(measures), F.lit(rule.name)).otherwise(rest), reversed(rules),
                  F.lit(None).cast("string"))
    return F.when(reduce(lambda a, b: a | b, [rule.rejects(measures) for rule in order]), name)


def drop_bad_documents(docs: DataFrame, order: Sequence[Rule] = RULES, text_column: str = "text") -> DataFrame:
    """Documents that no rule rejects, with their columns as they are.

    A measure is computed only when a rule that needs it is reached.  Null and
    empty texts break no rule and stay.
    """
    return docs.where(first_rejection(order, from_text(text_or_empty(text_column)), order).isNull())

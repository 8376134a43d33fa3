"""Find the phrases of each language whose words belong together.

A phrase of two or three words scores high if its parts rarely occur without
each other: with ``a`` occurrences of the phrase, ``l`` of what stands before a
cut and ``r`` of what follows it, the score of the cut is ``a * a / (l * r)`` in
millionths, and the lowest cut counts.

Phrases grow word by word, the most promising first.  No phrase that begins with
``v w`` can score more than ``f(v w) / f(v)``, so the counts of pairs of words
bound the scores of all that grow from them:

1. Words and pairs are counted.  A single word bounds nothing: what follows it
   may always do so.
2. A first threshold is set where it leaves about twice as many pairs as results
   are wanted.  Only pairs with a bound from there on are grown.
3. A language is settled when enough phrases reach its threshold and survive; all
   others, ties included, are then known to score less.  The rest go on with
   lower thresholds, the last of which is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiprisk.llm.raw_texts import byte_slices, text_bytes
from shiprisk.operators.joins import broadcast_if_small
from shiprisk.session import new_run_dir

SLICE_BYTES = 1_500_000  # texts that are counted together before Spark adds the counts up
FRONTIER_ROWS = 500_000  # pairs that are sent to all executors at most; more are joined by a shuffle
REACHES = (2, 16, None)  # pairs above the threshold of each round, in multiples of the wanted results; None: all
WORD, BLANK, BREAK = range(3)
BYTE_KINDS = np.zeros(256, np.uint8)
BYTE_KINDS[[0x20, 0x09]] = BLANK
BYTE_KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def words_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Words of the texts in lower case (A to Z); the piece of text that each is in; the text of each."""
    data, bounds = text_bytes(texts)
    kind = BYTE_KINDS[data]
    inside = kind == WORD
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    first = bounds[:-1][bounds[:-1] < bounds[1:]]  # a word ends with its text
    before[first] = False
    after[first[1:] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[data[inside]])])
    text = np.searchsorted(bounds, starts, "right") - 1
    return words.dictionary_encode(), np.cumsum(kind == BREAK)[starts] + text, text


def count_slice(langs: pa.Array, texts: pa.Array, sizes: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    """``lang, size, phrase, n`` of the phrases in some texts; the words of a language in all have size 0."""
    words, piece, text = words_of(texts)
    named = langs.dictionary_encode()
    lang = named.indices.to_numpy()[text].astype(np.int64)
    word, n_words = words.indices.to_numpy().astype(np.int64), len(words.dictionary)

    def counted(size: int, lang_of: np.ndarray, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([named.dictionary.take(pa.array(lang_of)), pa.array(np.full(len(n), size, np.int32)),
                                           phrases.view(pa.string()), pa.array(n)], names=["lang", "size", "phrase", "n"])

    if 0 in sizes:
        n = np.bincount(lang, minlength=len(named.dictionary))
        yield counted(0, np.arange(len(n)), pa.array([b""] * len(n), pa.binary()), n)
    own, phrases, langs_of = lang, None, None  # of the phrase that starts at each word
    for size in range(1, max(sizes) + 1):
        if size > 1:  # the next word has to be in the same piece
            whole = piece[size - 1:] == piece[:len(piece) - size + 1]
            own = np.where(whole, own[:len(whole)], -1)
        found = np.flatnonzero(own >= 0)
        distinct = pa.array(own[found] * n_words + word[found + size - 1]).dictionary_encode()
        at = distinct.indices.to_numpy()
        shorter, last = np.divmod(distinct.dictionary.to_numpy(), max(n_words, 1))
        added = words.dictionary.take(pa.array(last))
        if size == 1:
            langs_of, phrases = shorter, added
        else:
            langs_of = langs_of[shorter]
            phrases = pc.binary_join_element_wise(phrases.take(pa.array(shorter)), added, b" ")
        if size in sizes:
            yield counted(size, langs_of, phrases, np.bincount(at, minlength=len(shorter)))
        own = np.full(len(own), -1)
        own[found] = at


def count_phrases(texts: DataFrame, *sizes: int) -> DataFrame:
    """Counts of the phrases of these sizes in ``lang, text``, added up for some texts at a time only."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, 1, SLICE_BYTES):
                if pc.any(pc.greater(pc.binary_length(part.column(1)), 0)).as_py():
                    yield from count_slice(*part.columns, sizes)

    return texts.select("lang", "text").mapInArrow(run, "lang string, size int, phrase string, n long")


def millionths(a: str, left: str, right: str) -> Column:
    """``a * a / (left * right)`` in millionths without the fraction, exact beyond 64 bits."""
    a, left, right = (f"cast({c} as decimal(15))" for c in (a, left, right))
    return F.expr(f"cast(1000000 as decimal(7)) * {a} * {a} div ({left} * {right})")


def without_last(phrase: str, words: int) -> Column:
    """A phrase of so many words without its last one."""
    return F.substring_index(phrase, " ", words - 1)


def without_first(phrase: str, words: int) -> Column:
    return F.substring_index(phrase, " ", 1 - words)


def scored_pairs(counts: DataFrame) -> DataFrame:
    """Pairs of words with their score, and ``bound``, the most that a longer phrase with this beginning can score."""
    words = broadcast_if_small(counts.where("size = 1").select("lang", "phrase", "n"), FRONTIER_ROWS)
    pairs = counts.where("size = 2").select("lang", "phrase", F.col("n").alias("a"), without_last("phrase", 2).alias("first"),
                                            without_first("phrase", 2).alias("second"))
    return (pairs.join(words.toDF("lang", "first", "l"), ["lang", "first"]).join(words.toDF("lang", "second", "r"), ["lang", "second"])
            .select("lang", "phrase", "a", "l", "r", millionths("a", "l", "r").alias("score"),
                    millionths("a", "a", "l").alias("bound")))


def thresholds(pairs: DataFrame, wanted: int | None) -> DataFrame:
    """For each language a score that about ``wanted`` of its pairs reach, or 0 if it has fewer or all are wanted."""
    if wanted is None:
        return pairs.select("lang").distinct().withColumn("least", F.lit(0).cast("long"))
    # some 160 steps of scores for each language
    steps = pairs.groupBy("lang", F.floor(8 * F.log2(F.col("score") + 1)).alias("step")).agg(
        F.min("score").alias("least"), F.count("*").alias("n"))
    reached = F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("step")))
    return steps.withColumn("reached", reached).groupBy("lang").agg(
        F.coalesce(F.max(F.when(F.col("reached") >= wanted, F.col("least"))), F.lit(0)).alias("least"))


def grown(texts: DataFrame, pairs: DataFrame, min_count: int) -> DataFrame:
    """Frequent phrases of three words that may reach the threshold, or hold a pair that does."""
    front = broadcast_if_small(pairs.where("bound >= least").select(
        "lang", "phrase", (F.col("score") >= F.col("least")).alias("judged")), FRONTIER_ROWS)
    counted = count_phrases(texts, 3).withColumns({"head": without_last("phrase", 3), "tail": without_first("phrase", 3)})
    return (counted.join(front.select("lang", F.col("phrase").alias("head"), F.lit(True).alias("grows")), ["lang", "head"], "left")
            .join(front.where("judged").select("lang", F.col("phrase").alias("tail"), F.lit(True).alias("holds")), ["lang", "tail"], "left")
            .where("grows or holds").groupBy("lang", "phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= min_count))


def scored_triples(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    """Phrases of three words with the score of their lower cut; of equal ones, the first."""
    head = pairs.select("lang", F.col("phrase").alias("head"), F.col("a").alias("first_two"), F.col("l").alias("first"))
    tail = pairs.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("last_two"), F.col("r").alias("last"))
    cuts = (triples.withColumns({"head": without_last("phrase", 3), "tail": without_first("phrase", 3)})
            .join(head, ["lang", "head"]).join(tail, ["lang", "tail"])
            .withColumns({"early": millionths("a", "first", "last_two"), "late": millionths("a", "first_two", "last")}))
    early = F.col("early") <= F.col("late")
    return cuts.select("lang", "phrase", "a", F.when(early, F.col("first")).otherwise(F.col("first_two")).alias("l"),
                       F.when(early, F.col("last_two")).otherwise(F.col("last")).alias("r"),
                       F.least("early", "late").alias("score"))


def collocations(docs: DataFrame, top: int = 2000, min_count: int = 10, absorbed_percent: int = 50,
                 text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by score, then frequency, then in the order of their bytes.

    A to Z are read in lower case.  Texts are split into pieces at line breaks and
    at any of ``.,;:!?``, and these into words at blanks and tabs; no phrase
    reaches over a piece.  Phrases have two or three words and at least
    ``min_count`` occurrences, overlapping ones included.  A pair is left out if
    a phrase of three words that holds it has ``absorbed_percent`` of its
    occurrences or more.

    Columns: ``lang`` (``und`` for null), ``rank`` from 1, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (words of the language in all) and ``score``.  Null and empty
    texts have no words; repeated rows count each time.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_column).cast("string").alias("text")).where("text is not null")
    count_phrases(texts, 0, 1, 2).groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")) \
        .where((F.col("n") >= min_count) | (F.col("size") == 0)).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    scored_pairs(counts).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    found = []
    for step, reach in enumerate(REACHES):
        least = F.broadcast(thresholds(pairs, reach and reach * top))  # one row for each language
        triples_at, found_at = f"{folder}/triples-{step}", f"{folder}/found-{step}"
        open_pairs = pairs.join(least, "lang")
        grown(texts.join(F.broadcast(least.select("lang")), "lang", "left_semi"), open_pairs, min_count).write.parquet(triples_at)
        triples = spark.read.parquet(triples_at)
        holders = triples.select("lang", "a", F.explode(F.array(without_last("phrase", 3), without_first("phrase", 3))).alias("phrase")) \
            .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
        kept = open_pairs.join(holders, ["lang", "phrase"], "left") \
            .where(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True)))
        columns = ["lang", "phrase", "a", "l", "r", "score"]
        rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
        kept.select(*columns).union(scored_triples(triples, pairs).select(*columns)).join(least, "lang") \
            .where("score >= least").withColumn("rank", rank).where(F.col("rank") <= top).write.parquet(found_at)
        best = spark.read.parquet(found_at)
        settled = least.join(best.groupBy("lang").agg(F.count("*").alias("reached")), "lang", "left") \
            .where((F.col("least") == 0) | (F.col("reached") >= top)).select("lang")
        found.append(best.join(F.broadcast(settled), "lang", "left_semi"))
        pairs = pairs.join(F.broadcast(settled), "lang", "left_anti")
        if pairs.isEmpty():
            break
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    totals = counts.where("size = 0").select("lang", F.col("n"))
    return every.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

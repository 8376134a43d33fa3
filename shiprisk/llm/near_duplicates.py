"""Group documents whose sets of word shingles are nearly equal.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches 0.75; groups are the connected components of the links.

1. Every whole text becomes a set of shingle hashes.  Equal sets are one from
   here on.  Of each set, the ``KEYS`` smallest hashes serve as keys, and a
   bitmap of 1,024 bits with the size serves as its signature.
2. Linked sets share keys: as hashes are random, two sets at the threshold share
   none with a probability of 4 ** -KEYS.  Keys of many sets (a passage that
   many documents quote) tell nothing about most of them, so only sets that
   have many such keys meet there; the others still share enough rare keys.
3. Each set is compared with the most typical set of each of its keys, and then
   with others from a large group that it shares a key with but isn't in.  This
   joins large groups of copies at the cost of a few comparisons a copy.
4. The sets of a key that are not yet in one group form a signature tree, whose
   nodes hold the OR of the bitmaps below them and the range of sizes.  The tree
   is traversed against itself; pairs of nodes whose sets cannot overlap enough,
   or are in one group already, are dropped with all that is below them.
5. What is left is compared exactly, shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiprisk.llm.batches import SpanHasher, add_text_columns, expand, mix, word_spans
from shiprisk.operators.joins import broadcast_if_small
from shiprisk.session import new_run_dir

SHINGLE = 5
KEYS = 32
WORDS = 16  # of 64 bits in a bitmap
CROWDED = 100  # sets that share a key from which it tells little
TYPICAL = 4  # keys shared with a typical set from which the two are compared at once
LARGE = 8  # sets of one group that share a key from which others with the key are compared with one of them
FAN = 8  # children of a tree node
CELL = 5000  # sets of one key that a task compares with each other or with as many others


class Shingler:
    """Sets of hashed word shingles of texts."""

    def __init__(self) -> None:
        self.hasher = SpanHasher()
        lower = np.arange(256)
        lower[65:91] += 32
        self.codes = mix(lower.astype(np.uint64) + np.uint64(1))

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """Sorted distinct shingles of each text."""
        data, starts, ends, first, _ = word_spans(texts)
        words = self.hasher(self.codes[data], starts, ends)
        found = np.zeros(len(words), np.uint64)
        for i in range(min(SHINGLE, len(words))):
            found[:len(words) - i] = mix(found[:len(words) - i] + words[i:])
        out = []
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= SHINGLE:
                out.append(np.unique(found[a:b - SHINGLE + 1]))
            elif b > a:  # the whole sequence is the only shingle
                own = np.full(1, b - a, np.uint64)
                for i in range(a, b):
                    own = mix(own + words[i:i + 1])
                out.append(own)
            else:
                out.append(np.zeros(0, np.uint64))
        return out


def signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def with_signatures(docs: DataFrame, text_column: str) -> DataFrame:
    """Add ``set_id`` (null without words), ``n_shingles``, ``keys`` and ``bits``."""
    def prepare():
        shingler = Shingler()

        def compute(texts: list[str]) -> list:
            ids, keys, bits = [], [], []
            sets = shingler(texts)
            for s in sets:
                ids.append(int(signed(mix(s + np.uint64(7)).sum(keepdims=True))[0]) if len(s) else None)
                keys.append(signed(s[:KEYS]))
                flags = np.zeros(64 * WORDS, np.uint8)
                flags[s >> np.uint64(54)] = 1
                bits.append(np.packbits(flags).tobytes())
            return [ids, [len(s) for s in sets], keys, bits]

        return compute

    return add_text_columns(docs, text_column, [
        T.StructField("set_id", T.LongType()), T.StructField("n_shingles", T.LongType()),
        T.StructField("keys", T.ArrayType(T.LongType())), T.StructField("bits", T.BinaryType())], prepare)


def tree_pairs(group: np.ndarray, n: np.ndarray, bits: np.ndarray, root: np.ndarray, block: np.ndarray,
               within: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that may link, from a signature tree over each group of neighbouring rows.

    ``root`` is the group of copies that a row is known to be in.  Rows with the
    same ``block`` are only paired if ``within`` is set.
    """
    extra = n - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    levels = [(n, n, bits, extra, root, root, np.arange(len(n)), np.arange(1, len(n) + 1))]
    owner = group
    while len(owner) > 1 and (owner[1:] == owner[:-1]).any():
        new = np.concatenate([[True], owner[1:] != owner[:-1]])
        place = np.arange(len(owner)) - np.maximum.accumulate(np.where(new, np.arange(len(owner)), 0))
        starts = np.flatnonzero(place % FAN == 0)
        low, high, own, more, first, last = levels[-1][:6]
        levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts),
                       np.bitwise_or.reduceat(own, starts), np.maximum.reduceat(more, starts),
                       np.minimum.reduceat(first, starts), np.maximum.reduceat(last, starts),
                       starts, np.append(starts[1:], len(owner))))
        owner = owner[starts]
    top = np.arange(len(owner))
    work = [(len(levels) - 1, top, top)]
    while work:
        level, a, b = work.pop()
        if len(a) > 4096:
            work += [(level, a[i:i + 4096], b[i:i + 4096]) for i in range(0, len(a), 4096)]
            continue
        low, high, own, more, first, last, starts, ends = levels[level]
        keep = (4 * high[a] >= 3 * low[b]) & (4 * high[b] >= 3 * low[a])
        keep &= (np.minimum(first[a], first[b]) != np.maximum(last[a], last[b]))
        a, b = a[keep], b[keep]
        most = np.bitwise_count(own[a] & own[b]).sum(axis=1, dtype=np.int64) + np.minimum(more[a], more[b])
        keep = 7 * most >= 3 * (low[a] + low[b])  # 0.75 of the union is 3/7 of both sizes
        a, b = a[keep], b[keep]
        if level == 0:
            keep = (a < b) & ((block[a] != block[b]) | within[a])
            if keep.any():
                yield a[keep], b[keep]
            continue
        children = ends[b] - starts[b]
        left = expand(starts[a], ends[a] - starts[a])
        pair = np.repeat(np.arange(len(a)), ends[a] - starts[a])
        right = expand(starts[b][pair], children[pair])
        left = np.repeat(left, children[pair])
        keep = left <= right  # a node against itself gives each pair of children once
        work.append((level - 1, left[keep], right[keep]))


def first_meeting(x: np.ndarray, y: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Whether two sets with the keys ``x`` and ``y`` share none that is smaller than ``key``."""
    out = np.ones(len(key), bool)
    for i in range(0, len(key), 8192):
        a, b = x[i:i + 8192, :, None], y[i:i + 8192, None, :]
        out[i:i + 8192] = ~((a == b) & (a < key[i:i + 8192, None, None])).any(axis=(1, 2))
    return out


def possible_links(rows: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of sets that share a key and may link, found in signature trees.

    ``rows`` has the sets of each cell (``key, low, high``), with ``set_id,
    n_shingles, bits, root, block`` and all keys of the set, ``own_keys``.  A
    pair comes once, from the smallest key that both have.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            table = pa.Table.from_batches(held)
            if table.num_rows < 20_000:
                continue
            cells = cell_numbers(table)
            if cells[0] == cells[-1]:
                continue
            cut = int(np.searchsorted(cells, cells[-1]))
            yield from search(table.slice(0, cut))
            held = table.slice(cut).to_batches()
        if held:
            yield from search(pa.Table.from_batches(held))

    def cell_numbers(table: pa.Table) -> np.ndarray:
        named = [table[c].to_numpy() for c in ("key", "low", "high")]
        changes = np.zeros(len(named[0]), bool)
        for c in named:
            changes[1:] |= c[1:] != c[:-1]
        return np.cumsum(changes)

    def search(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ids = table["set_id"].to_numpy()
        bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(-1, WORDS)
        within = table["low"].to_numpy() == table["high"].to_numpy()
        key, lists = table["key"].to_numpy(), table["own_keys"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        own = np.full((len(ids), KEYS), np.iinfo(np.int64).max)
        own[np.arange(KEYS) < sizes[:, None]] = lists.flatten().to_numpy()
        for a, b in tree_pairs(cell_numbers(table), table["n_shingles"].to_numpy(), bits, table["root"].to_numpy(),
                               table["block"].to_numpy(), within):
            new = first_meeting(own[a], own[b], key[a])
            a, b = a[new], b[new]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[a], ids[b])), pa.array(np.maximum(ids[a], ids[b]))],
                                             names=["a", "b"])

    return (rows.select("key", "low", "high", "set_id", "n_shingles", "bits", "root", "block", "own_keys")
            .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "n_shingles", "set_id")
            .mapInArrow(run, "a long, b long"))


def connected(links: DataFrame, folder: str) -> DataFrame:
    """Smallest id (``root``) that each linked id (``id``) reaches; for ids that have a link.

    Each round points all larger neighbours of an id to its smallest one, then
    all smaller ones; rounds end when nothing moves, after a number of rounds
    that grows with the logarithm of the longest chain.
    """
    spark = links.sparkSession
    links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct() \
        .write.parquet(f"{folder}/0")
    before = None
    for step in range(1, 100):
        edges = spark.read.parquet(f"{folder}/{step - 1}")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
        both = edges.union(edges.select("b", "a").toDF("a", "b"))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("m"))
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        nearest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(nearest, "a")
        small.where("b != m").select("b", "m").union(nearest).toDF("a", "b").distinct() \
            .write.parquet(f"{folder}/{step}")
    else:
        raise RuntimeError("the groups of near copies did not settle")
    roots = edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
    return roots.union(edges.select("b", "b").distinct())


def with_roots(sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each set's group, which is the set itself if it has no link."""
    return sets.join(roots.withColumnRenamed("id", "set_id"), "set_id", "left") \
        .withColumn("root", F.coalesce("root", "set_id"))


def verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """The pairs whose similarity reaches the threshold, compared shingle by shingle.

    ``sets`` names one document of each set (``text_key``); ``docs`` has these
    texts.  Only the texts of sets in a pair are read into shingles again.
    """
    spark = pairs.sparkSession
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = broadcast_if_small(sets.join(wanted, "set_id").select("set_id", "text_key"))
    texts = docs.join(wanted, "text_key").groupBy("set_id").agg(F.min("text").alias("text"))

    def prepare():
        shingler = Shingler()
        return lambda batch: [[signed(s) for s in shingler(batch)]]

    add_text_columns(texts, "text", [T.StructField("shingles", T.ArrayType(T.LongType()))], prepare) \
        .select("set_id", "shingles").write.parquet(f"{folder}/shingles")
    shingles = spark.read.parquet(f"{folder}/shingles")
    shared = F.size(F.array_intersect("x", "y"))
    return (pairs.join(shingles.toDF("a", "x"), "a").join(shingles.toDF("b", "y"), "b")
            .where(100 * shared >= 75 * (F.size("x") + F.size("y") - shared)).select("a", "b"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group of near copies of every document.

    Words are runs without blanks, tabs and line breaks, with A-Z in lower case.
    A text of fewer than five words has the whole sequence as its one shingle;
    one without words, or a null text, has none and links with nothing.

    One row per input row, repeated ones too: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id in the group; null if none has an id),
    ``group_key`` (a number that stands for the group; null without words) and
    ``text_key`` (a hash of the text).
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text")) \
        .withColumn("text_key", F.xxhash64("text"))
    with_signatures(texts, "text").drop("text").write.parquet(f"{folder}/signatures")
    signatures = spark.read.parquet(f"{folder}/signatures")
    signatures.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.min("text_key").alias("text_key"), F.min("n_shingles").alias("n_shingles"),
        F.min("keys").alias("keys"), F.min("bits").alias("bits")).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    # sets by shared key; crowded keys only for sets that have many of them
    keys = sets.select("set_id", F.size("keys").alias("n_keys"), F.explode("keys").alias("key"))
    met = keys.join(keys.groupBy("key").agg(F.count("*").alias("met")).where("met > 1"), "key")
    common = met.where(F.col("met") > CROWDED).groupBy("set_id").agg(
        (4 * F.count("*") > F.min("n_keys")).alias("is_common")).where("is_common")
    met = met.join(common, "set_id", "left").where((F.col("met") <= CROWDED) | F.col("is_common"))
    met.select("key", "set_id", "met").write.parquet(f"{folder}/keys")
    met = spark.read.parquet(f"{folder}/keys")

    # every set against the most typical one of each key
    weights = met.groupBy("set_id").agg(F.sum("met").alias("weight"))
    leaders = met.join(weights, "set_id").groupBy("key").agg(F.max(F.struct("weight", "set_id"))["set_id"].alias("leader"))
    near = (met.join(leaders, "key").where("set_id != leader")
            .groupBy(F.least("set_id", "leader").alias("a"), F.greatest("set_id", "leader").alias("b"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= TYPICAL).select("a", "b"))
    near.write.parquet(f"{folder}/near")
    verified(spark.read.parquet(f"{folder}/near"), sets, texts, f"{folder}/first").write.parquet(f"{folder}/links-1")
    links = spark.read.parquet(f"{folder}/links-1")

    # sets outside a large group against one of its members for each key, another for each
    known = with_roots(met, connected(links, f"{folder}/roots-1"))
    member = F.max(F.struct(F.xxhash64("key", "set_id"), "set_id"))["set_id"].alias("leader")
    largest = (known.groupBy("key", F.col("root").alias("group")).agg(F.count("*").alias("n"), member)
               .where(F.col("n") >= LARGE).groupBy("key").agg(F.max(F.struct("n", "group", "leader")).alias("own"))
               .select("key", "own.group", "own.leader"))
    others = known.join(largest, "key").where(F.col("root") != F.col("group")).groupBy("set_id", "group").agg(
        F.count("*").alias("n"), F.collect_set("leader").alias("leaders")).where(F.col("n") >= KEYS // 2)
    others.select("set_id", F.explode("leaders").alias("leader")).select(
        F.least("set_id", "leader").alias("a"), F.greatest("set_id", "leader").alias("b")).distinct() \
        .write.parquet(f"{folder}/near-2")
    verified(spark.read.parquet(f"{folder}/near-2"), sets, texts, f"{folder}/second").write.parquet(f"{folder}/links-2")
    links = links.union(spark.read.parquet(f"{folder}/links-2"))

    # signature trees over the sets of each key that are not in one group yet
    known = with_roots(met, connected(links, f"{folder}/roots-2"))
    open_keys = known.groupBy("key").agg(F.min("root").alias("x"), F.max("root").alias("y"), F.count("*").alias("n")) \
        .where("x != y").select("key", F.ceil(F.col("n") / CELL).cast("int").alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    cells = (known.join(open_keys, "key")
             .select("key", "set_id", "root", F.pmod(F.xxhash64("set_id"), "blocks").cast("int").alias("block"), other)
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
             .join(sets.select("set_id", "n_shingles", "bits"), "set_id")
             .join(met.groupBy("set_id").agg(F.collect_list("key").alias("own_keys")), "set_id"))
    possible_links(cells).write.parquet(f"{folder}/possible")
    verified(spark.read.parquet(f"{folder}/possible"), sets, texts, f"{folder}/third") \
        .write.parquet(f"{folder}/links-3")
    roots = connected(links.union(spark.read.parquet(f"{folder}/links-3")), f"{folder}/roots-3")

    own = with_roots(sets.select("set_id", "doc_id"), roots).withColumnRenamed("root", "group_key")
    smallest = own.groupBy("group_key").agg(F.min("doc_id").alias("component_id"))
    groups = own.select("set_id", "group_key").join(smallest, "group_key")
    return signatures.select("doc_id", "text_key", "n_shingles", "set_id").join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
        .alias("component_id"), "group_key", "text_key")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group of near copies, that with the smallest id (null ids last).

    Texts without words have no copies, so all of them stay.
    """
    groups = near_duplicate_groups(docs, id_column, text_column).where("group_key is not null")
    first = groups.groupBy("group_key").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("own")).select("own.*")
    key = F.xxhash64(F.col(text_column).cast("string"))
    wordless = ~F.coalesce(F.col(text_column).cast("string"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    keyed = docs.where(~wordless).withColumn("__key", key)
    kept = keyed.join(first, keyed[id_column].eqNullSafe(first["doc_id"]) & (keyed["__key"] == first["text_key"]), "left_semi")
    return kept.dropDuplicates([id_column, "__key"]).drop("__key").union(docs.where(wordless))

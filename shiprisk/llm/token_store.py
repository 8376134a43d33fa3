"""Token ids of a corpus in binary files, stored as compressed byte planes.

One file holds the documents of one range of ids, in ascending order:

    magic | chunk 0 | chunk 1 | ... | index | length of the index (8 bytes) | magic

A chunk is ``CHUNK`` ids (fewer in the last one) as unsigned 32-bit integers,
transposed into four byte planes; each plane is compressed with zstandard.  The
high planes of a small vocabulary are nearly constant, so they take no room.
The index, compressed too, lists for every chunk its offset and the sizes of
its planes, and for every document its id and number of token ids, so a reader
can fetch single chunks.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from shiprisk.llm.batches import chunks
from shiprisk.llm.pretokens import PieceEncoder, character_kinds
from shiprisk.llm.token_counts import encode_words, special_pattern

MAGIC = b"IDPLANE1"
CHUNK = 1 << 18
NO_ID = np.iinfo(np.int64).min  # stands for a null document id


def write_file(out: BinaryIO, docs: Iterable[tuple[int | None, np.ndarray]]) -> tuple[int, int]:
    """Write (document id, token ids) pairs in their order; gives the numbers of both."""
    press = zstandard.ZstdCompressor(level=3)
    out.write(MAGIC)
    at, waiting, held = len(MAGIC), [], 0
    doc_ids, counts, index = [], [], []

    def flush(ids: np.ndarray) -> None:
        nonlocal at
        planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
        packed = [press.compress(p.tobytes()) for p in planes]
        index.append([at, len(ids), *map(len, packed)])
        for p in packed:
            out.write(p)
            at += len(p)

    for doc_id, ids in docs:
        doc_ids.append(NO_ID if doc_id is None else doc_id)
        counts.append(len(ids))
        waiting.append(ids)
        held += len(ids)
        if held >= CHUNK:
            joined = np.concatenate(waiting)
            full = held // CHUNK * CHUNK
            for start in range(0, full, CHUNK):
                flush(joined[start:start + CHUNK])
            waiting, held = [joined[full:]], held - full
    if held:
        flush(np.concatenate(waiting))
    footer = press.compress(struct.pack("<QQ", len(index), len(doc_ids))
                            + np.array(index, "<i8").tobytes() + np.array(doc_ids, "<i8").tobytes()
                            + np.array(counts, "<i8").tobytes())
    out.write(footer + struct.pack("<Q", len(footer)) + MAGIC)
    return len(doc_ids), int(sum(counts))


def read_file(file: BinaryIO) -> Iterator[tuple[int | None, np.ndarray]]:
    """(document id, token ids) pairs of a file in their order, a chunk at a time."""
    unpack = zstandard.ZstdDecompressor()
    file.seek(0, io.SEEK_END)
    tail = file.tell() - len(MAGIC) - 8
    file.seek(tail)
    size, = struct.unpack("<Q", file.read(8))
    if file.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a file of token ids, or not a whole one")
    file.seek(tail - size)
    footer = unpack.decompress(file.read(size))
    n_chunks, n_docs = struct.unpack_from("<QQ", footer)
    index = np.frombuffer(footer, "<i8", 6 * n_chunks, 16).reshape(-1, 6).tolist()
    doc_ids, counts = np.frombuffer(footer, "<i8", 2 * n_docs, 16 + 48 * n_chunks).reshape(2, -1).tolist()
    waiting, held, chunk = [np.zeros(0, np.uint32)], 0, 0
    for doc_id, count in zip(doc_ids, counts, strict=True):
        while held < count:
            at, n, *sizes = index[chunk]
            file.seek(at)
            planes = [np.frombuffer(unpack.decompress(file.read(s)), np.uint8) for s in sizes]
            waiting.append(np.stack(planes, axis=1).reshape(-1).view("<u4"))
            held, chunk = held + n, chunk + 1
        if len(waiting) > 1:
            waiting = [np.concatenate(waiting)]
        yield None if doc_id == NO_ID else doc_id, waiting[0][:count]
        waiting, held = [waiting[0][count:]], held - count


def full_address(spark: SparkSession, folder: str) -> str:
    """Address of a folder with its file system, as Spark understands it; without one it is on the default one."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return system.makeQualified(path).toString()


def located(address: str) -> tuple[fs.FileSystem, str]:
    """File system and path of an address with a scheme."""
    if address.startswith("file:"):
        return fs.LocalFileSystem(), "/" + address.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(address)


def write_token_ids(docs: DataFrame, folder: str, definition: str, end_id: int = 0,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text, add ``end_id``, and store the ids in files under ``folder``.

    Files follow each other in ascending order of document id (null ids first;
    documents with the same id in the order of their texts).  ``folder`` must be
    one that all executors reach.  Returns the list of files (``file_no, path,
    n_docs, n_ids``), stored there too, under ``files``: a task that is run
    again writes a file of its own, and only files on the list count.
    """
    spark = docs.sparkSession
    address = full_address(spark, folder)
    kinds = character_kinds()
    ordered = (docs.select(F.col(id_column).cast("long").alias("doc_id"),
                           F.coalesce(F.col(text_column), F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(definition)
        special = special_pattern(tokenizer)
        encoder = PieceEncoder(kinds, lambda words: encode_words(tokenizer, words))
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return

        def encoded() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in (b for source in ([first], batches) for b in source):
                ids_of, texts = (c.to_pylist() for c in batch.columns)
                for start, end in chunks([len(t) for t in texts]):
                    ids, bounds = encoder(texts[start:end])
                    for k, i in enumerate(range(start, end)):
                        own = ids[bounds[k]:bounds[k + 1]]
                        if special and special.search(texts[i]):
                            own = np.array(tokenizer.encode(texts[i], add_special_tokens=False).ids, np.uint32)
                        yield ids_of[i], np.append(own, np.uint32(end_id))

        system, root = located(address)
        system.create_dir(root, recursive=True)
        name = f"{root.rstrip('/')}/ids-{uuid.uuid4().hex}.bin"
        with system.open_output_stream(name) as out:
            n_docs, n_ids = write_file(out, encoded())
        yield pa.RecordBatch.from_pydict({"file_no": [TaskContext.get().partitionId()], "path": [name],
                                          "n_docs": [n_docs], "n_ids": [n_ids]})

    listing = f"{folder.rstrip('/')}/files"
    ordered.mapInArrow(write, "file_no long, path string, n_docs long, n_ids long").write.parquet(listing)
    return spark.read.parquet(listing)


def read_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files written by :func:`write_token_ids`.

    One row per document: ``doc_id``, ``start`` (token ids of all documents
    before it) and ``token_ids`` (little-endian unsigned 32-bit integers).
    """
    # one row per file: as many as the writing job had tasks
    files = spark.read.parquet(f"{folder.rstrip('/')}/files").orderBy("file_no").collect()
    starts = np.cumsum([0] + [f.n_ids for f in files]).tolist()
    listed = spark.createDataFrame([(f.path, s) for f, s in zip(files, starts, strict=False)],
                                   "path string, start long")

    address = full_address(spark, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = located(address)
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with system.open_input_file(path) as file:
                    rows, size = [], 0
                    for doc_id, ids in read_file(file):
                        rows.append((doc_id, start, ids.tobytes()))
                        start, size = start + len(ids), size + len(ids)
                        if size >= 4 * CHUNK:
                            yield packed(rows)
                            rows, size = [], 0
                    if rows:
                        yield packed(rows)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.binary()), strict=True)],
            names=["doc_id", "start", "token_ids"])

    return listed.repartition(max(1, len(files))).mapInArrow(
        read, T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
                            T.StructField("token_ids", T.BinaryType())]))

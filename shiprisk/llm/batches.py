"""Texts in Arrow batches: added columns, and hashes of many spans at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Characters of text that one call of a column function gets, unless a single text is longer.
CHUNK_CHARS = 1_000_000

TextFunction = Callable[..., list]


def add_text_columns(df: DataFrame, text_column: str, fields: list[T.StructField],
                     prepare: Callable[[], TextFunction], with_column: str | None = None) -> DataFrame:
    """``df`` with new columns computed from its text column, in Arrow batches.

    ``prepare`` runs once per task and returns a function from a list of texts
    (null texts come as "") to one sequence of values per field; the values of
    ``with_column``, as doubles, are its second argument if given.  Existing
    columns with the name of a new field are replaced; all others stay.
    """
    names = {f.name for f in fields}
    kept = [f for f in df.schema.fields if f.name not in names]
    used = [df[text_column].cast("string").alias("__text")]
    if with_column:
        used.append(df[with_column].cast("double").alias("__with"))
    source = df.select(*[df[f.name] for f in kept], *used)
    schema = T.StructType(kept + fields)
    kept_names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            sizes = pc.fill_null(pc.utf8_length(batch.column(len(kept))), 0).to_pylist()
            for start, end in chunks(sizes):
                part = batch.slice(start, end - start)
                texts, *more = (c.to_pylist() for c in part.columns[len(kept):])
                new = compute([t or "" for t in texts], *more)
                columns = part.columns[:len(kept)]
                columns += [v if isinstance(v, pa.Array) else pa.array(v, type=arrow_type(f.dataType))
                            for v, f in zip(new, fields, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=kept_names + [f.name for f in fields])

    return source.mapInArrow(run, schema)


def arrow_type(kind: T.DataType) -> pa.DataType:
    simple = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
              "string": pa.string(), "binary": pa.binary()}
    if isinstance(kind, T.ArrayType):
        return pa.list_(arrow_type(kind.elementType))
    if isinstance(kind, T.StructType):
        return pa.struct([(f.name, arrow_type(f.dataType)) for f in kind.fields])
    return simple[kind.simpleString()]


def chunks(lengths: list[int], limit: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges whose lengths add up to ``limit`` at most, one row at least."""
    start = total = 0
    for i, n in enumerate(lengths):
        if i > start and total + n > limit:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield start, len(lengths)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of many spans of one array, from a running polynomial sum."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        self.grow(1 << 16)

    def grow(self, n: int) -> None:
        inverse = pow(self.BASE, -1, 1 << 64)
        self.powers, self.inverses = (
            np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, b, np.uint64)]), dtype=np.uint64)
            for b in (self.BASE, inverse))

    def __call__(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash ``values[start:end]`` (unsigned 64-bit, well mixed) for each span."""
        if len(values) >= len(self.powers):
            self.grow(2 * len(values))
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[:len(values)], out=sums[1:])
        h = (sums[ends] - sums[starts]) * self.inverses[starts]
        return mix(h + (ends - starts).astype(np.uint64))


def expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start .. start+length-1`` of every span, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


IS_SEPARATOR = np.zeros(256, bool)
IS_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True


def word_spans(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs without blanks, tabs and line breaks) of many texts.

    Gives the UTF-8 bytes of all texts, one line break after each; start and end
    of every word; the first word of each text, and the end; where each text
    begins, and the end.
    """
    raw = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    edges = np.flatnonzero(np.diff(IS_SEPARATOR[data], prepend=True))
    offsets = np.cumsum([0] + [len(r) + 1 for r in raw])
    starts, ends = edges[::2], edges[1::2]
    return data, starts, ends, np.searchsorted(starts, offsets), offsets

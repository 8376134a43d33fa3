"""Column expressions that the native operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 1000  # characters


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def powers(size: Column) -> Column:
    """1, 2, 4 and so on, up to the size."""
    return F.transform(F.sequence(F.lit(0), F.length(F.bin(size)) - 1), lambda k: F.pow(F.lit(2), k).cast("int"))


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each element joined with all before it, as in running totals.

    Each pass doubles how far back an element reaches, so an array of n elements
    takes about n log n steps.  Grouping must not matter to ``join``.
    """
    def reach(done: Column, step: Column) -> Column:
        return F.transform(done, lambda v, i: F.when(i >= step, join(F.get(done, i - step), v)).otherwise(v))

    return let(values, lambda own: F.aggregate(powers(F.size(own)), own, reach))


def count_below(ascending: Column, bound: Column) -> Column:
    """How many elements of an ascending array are below a bound, by binary search."""
    return F.aggregate(F.reverse(powers(F.size(ascending))), F.lit(0), lambda at, step: at + F.when(
        F.get(ascending, at + step - 1) < bound, step).otherwise(F.lit(0)))


def blocks_of(text: Column) -> Column:
    """A text in blocks of equal length, from which :func:`part` takes any part without reading all before it."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def part(blocks: Column, start: Column, end: Column) -> Column:
    """Characters of a text in blocks, from ``start`` up to ``end``."""
    first = F.floor(start / BLOCK).cast("int")
    last = F.floor(end / BLOCK).cast("int")
    return F.substring(F.array_join(F.slice(blocks, first + 1, last - first + 1), ""), start - first * BLOCK + 1, end - start)


MATCHES = "array<struct<start:int,end:int,text:string,between:string>>"


def all_matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of a pattern.

    Each has its start and end in code points, its text, and the text between it
    and the match before.
    """
    def place(found: Column) -> Column:
        lengths = F.transform(found["own"], lambda own, i: F.length(own) + F.length(F.get(found["between"], i)))
        return let(running(lengths, lambda a, b: a + b), lambda ends: F.transform(found["own"], lambda own, i: F.struct(
            (F.get(ends, i) - F.length(own)).alias("start"), F.get(ends, i).alias("end"), own.alias("text"),
            F.get(found["between"], i).alias("between"))).cast(MATCHES))

    found = F.struct(F.split(text, pattern).alias("between"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("own"))
    return F.when(text.rlike(pattern), let(found, place)).otherwise(F.array().cast(MATCHES))

"""Header CSV landing with a fixed column order and a lossless read back.

Written values keep leading and trailing spaces, nulls stay distinct from
empty text, timestamps keep their fraction and no value is re-typed on read.
Line breaks inside text are written as \\n and \\r, and a backslash as \\s, so
that a record is one line and files can be read in parallel splits;
:func:`csv_scan_current` turns them back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shiprisk.sources import datasets

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
DATE_FORMAT = "yyyy-MM-dd"

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    # null is written as nothing, empty text as "" so they read back apart
    "nullValue": "",
    "emptyValue": '""',
}

READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    # An unquoted empty field is null and a quoted "" is empty text.  The
    # parser hands unquoted empty fields over as ``nullValue``; a NUL character
    # never occurs as a whole text value, so only those fields become null.
    "nullValue": "\u0000",
    "emptyValue": "",
    "enforceSchema": "false",
}


# in writing order; reading turns them back last to first, so no backslash is read twice
LINE_ESCAPES = (("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r"))


def _replace_in_texts(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    def replaced(name: str) -> Column:
        text = F.col(name)
        for old, new in pairs:
            text = F.replace(text, F.lit(old), F.lit(new))
        return text.alias(name)

    return df.select(*[replaced(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
                       for f in df.schema.fields])


def csv_sink(df: DataFrame, base: str, columns: Sequence[str]) -> str:
    """Publish ``df`` as header CSV in ``columns`` order, replacing the previous version."""
    return datasets.publish(_replace_in_texts(df.select(*columns), LINE_ESCAPES), base, "csv", WRITE_OPTIONS)


def csv_sink_if_nonempty(df: DataFrame, base: str, columns: Sequence[str]) -> str | None:
    """As :func:`csv_sink`, but an empty batch leaves the previous version in place."""
    return datasets.publish_if_nonempty(_replace_in_texts(df.select(*columns), LINE_ESCAPES), base, "csv",
                                        WRITE_OPTIONS)


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read header CSV; with ``schema`` nothing is inferred (the default for known tables)."""
    reader = spark.read.options(**READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def csv_scan_current(spark: SparkSession, base: str, schema: StructType | None = None) -> DataFrame:
    """Read the current version of a CSV dataset written by :func:`csv_sink`."""
    path = datasets.current_path(spark, base)
    if path is None:
        raise FileNotFoundError(f"no committed version under {base}")
    return _replace_in_texts(csv_scan(spark, path, schema), [(new, old) for old, new in reversed(LINE_ESCAPES)])

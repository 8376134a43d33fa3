"""JDBC warehouse sink and parallel scan.

The caller supplies the connection address and credentials; nothing is
hard-coded.  Loads go through Spark's JDBC writer, one connection per
partition, in batches of ``batchsize`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_sink(df: DataFrame, url: str, table: str, properties: dict[str, str],
              batchsize: int = 10_000, num_partitions: int | None = None,
              mode: str = "overwrite") -> None:
    """Load ``df`` into ``table``; with ``overwrite`` the table is dropped and recreated
    from the DataFrame's schema."""
    props = {"batchsize": str(batchsize), **properties}
    if num_partitions:
        props["numPartitions"] = str(num_partitions)
    df.write.jdbc(url, table, mode=mode, properties=props)


def range_predicates(column: str, lower: int, upper: int, num_partitions: int) -> list[str]:
    """WHERE clauses that split a numeric column into ``num_partitions`` ranges.

    The first range also takes nulls and values below ``lower``, the last
    takes values at or above its start, so every row falls in exactly one
    range whatever the bounds.
    """
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    if num_partitions == 1 or upper <= lower:
        return ["1 = 1"]
    stride = max((upper - lower) // num_partitions, 1)
    starts = [lower + i * stride for i in range(num_partitions)]
    starts = sorted(set(s for s in starts if s < upper)) or [lower]
    preds = []
    for i, start in enumerate(starts):
        if i == 0:
            nxt = starts[1] if len(starts) > 1 else None
            preds.append(f"({column} < {nxt} OR {column} IS NULL)" if nxt is not None else "1 = 1")
        elif i == len(starts) - 1:
            preds.append(f"{column} >= {start}")
        else:
            preds.append(f"{column} >= {start} AND {column} < {starts[i + 1]}")
    return preds


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read ``table``; with a column, bounds and a number of ranges the read runs in
    parallel, one query per range, and still returns every row exactly once."""
    if column is None:
        return spark.read.jdbc(url, table, properties=properties)
    preds = range_predicates(column, int(lower), int(upper), int(num_partitions or 1))
    return spark.read.jdbc(url, table, predicates=preds, properties=properties)


def table_exists(spark: SparkSession, url: str, properties: dict[str, str], table: str) -> bool:
    """Whether the database lists a table; failures to ask it are raised."""
    jvm = spark.sparkContext._jvm
    given = jvm.java.util.Properties()
    for key, value in properties.items():
        given.setProperty(key, value)
    connection = jvm.java.sql.DriverManager.getConnection(url, given)
    try:
        *schema, name = table.split(".")
        found = connection.getMetaData()
        return any(found.getTables(None, schema[0] if schema else None, n, None).next()
                   for n in {name, name.lower(), name.upper()})
    finally:
        connection.close()


def execute_statements(spark: SparkSession, url: str, properties: dict[str, str],
                       statements: list[str]) -> None:
    """Run DDL/DML statements in one transaction on the driver (used for table swaps
    and merges; the data itself always moves through Spark)."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()

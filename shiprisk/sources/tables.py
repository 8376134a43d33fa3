"""Read the raw tables of the platform from a folder of Parquet files.

Each table is read with its declared schema, so types never depend on
inference and only the columns a plan uses are scanned (column pruning and
filter pushdown reach the Parquet reader).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiprisk import schemas

TABLE_SCHEMAS = {
    "locations": schemas.LOCATIONS,
    "routes": schemas.ROUTES,
    "weather_responses": schemas.WEATHER_RESPONSES,
    "weather_forecasts": schemas.WEATHER_FORECASTS,
    "shipments": schemas.SHIPMENTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` (e.g. ``shipments``) from folder ``root``."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def shipments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shipments")


def weather_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_responses")


def weather_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_forecasts")


def locations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "locations")


def routes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "routes")

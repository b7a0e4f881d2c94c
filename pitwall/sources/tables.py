"""Readers for the input tables: one Parquet object per table under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    The declared schema keeps column order and types stable; Parquet still
    prunes columns and pushes filters into the scan.
    """
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class Feeds:
    """Lazy access to the tables under one root, by attribute name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def live(self) -> dict[str, DataFrame]:
        """The six live-timing feeds, by table name."""
        return {name: read_table(self.spark, self.root, name) for name in schemas.LIVE_FEEDS}

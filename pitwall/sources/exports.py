"""CSV exports for the dashboard: a header and an unnamed 0-based index column.

The index follows the report's order without gathering the report into one
task: rows are range-partitioned and sorted by the order keys, the partition
layout is fixed with a reliable checkpoint, and each row's index is its
partition's offset (a running sum over per-partition counts, one row per
partition) plus its position inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pitwall.session import shared_root
from pitwall.sources import versioned
from pitwall.sources.landing import CSV_OPTIONS

INDEX_COLUMN = "idx"
#: An empty text (the unnamed index header included) is written as an empty field.
EXPORT_OPTIONS = {**CSV_OPTIONS, "emptyValue": ""}


def with_row_index(df: DataFrame, order: list[Column], name: str = INDEX_COLUMN) -> DataFrame:
    """``df`` with a consecutive 0-based index in ``order`` (ties in open order)."""
    shared_root(df.sparkSession)  # the checkpoint goes to the cluster's shared folder
    keyed = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = keyed.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_base")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", "_base", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    # One row per partition: a bounded broadcast.
    indexed = keyed.join(F.broadcast(offsets), "_part")
    return indexed.select(
        (F.col("_start") + F.col("_pos") - F.col("_base")).cast("bigint").alias(name), *df.columns
    )


def export_csv(df: DataFrame, path: str, order: list[Column]) -> str:
    """Write ``df`` as the current CSV at ``path``: header, then an unnamed index
    column first.  Returns the written version."""
    indexed = with_row_index(df, order).orderBy(INDEX_COLUMN)
    unnamed = indexed.withColumnRenamed(INDEX_COLUMN, "")
    return versioned.write_version(unnamed, path, fmt="csv", options=EXPORT_OPTIONS)


def read_export(spark, path: str, schema: StructType, index_name: str = INDEX_COLUMN) -> DataFrame:
    """The current export at ``path``, its unnamed first column named ``index_name``."""
    full = StructType([StructField(index_name, LongType(), True), *schema.fields])
    return versioned.read_latest(spark, path, schema=full, options=CSV_OPTIONS)

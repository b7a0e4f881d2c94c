"""Keyed tables kept as the changes that arrive, in plain Parquet.

Each batch appends its changed rows with the batch's number, and a reader takes the
newest row of each key.  A batch that is replayed after a failure appends the same
rows under the same number, so it changes nothing; one that was interrupted left no
committed file.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "_batch"


def append_changes(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)


def read_changes(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All changes so far with their batch numbers; none if nothing was written yet."""
    full = StructType([*schema.fields, StructField(BATCH, LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], full)


def newest(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row of each key (null keys match null keys), without batch numbers."""
    rows = [c for c in changes.columns if c != BATCH]
    return changes.groupBy(*keys).agg(F.max_by(F.struct(*rows), BATCH).alias("_row")).select("_row.*")


def compact(spark: SparkSession, path: str, schema: StructType, keys: list[str], out_path: str) -> None:
    """Write the newest rows of a table of changes to a new folder, as one batch.

    Run between two runs of the stream, which then goes on in the new folder.
    """
    changes = read_changes(spark, path, schema)
    last = changes.agg(F.max(BATCH)).first()[0] or 0
    append_changes(newest(changes, keys), out_path, last)

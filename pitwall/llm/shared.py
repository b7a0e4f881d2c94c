"""What the corpus operators share: stored intermediate tables and text scans."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pitwall.session import new_work_dir

#: Text bytes that a scan works on at once, whatever the number of documents.
SLICE_BYTES = 16_000_000

#: Byte table that lower-cases A-Z and leaves everything else.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def keep(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Cuts the lineage: a lost executor costs its running tasks, never the steps
    that led here, and every later reader sees the same rows.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, 'corpus')}/{label}"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(column: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def slices(batch: pa.RecordBatch, text: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``most`` bytes of text or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if i > start and held + size > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def scan_texts(
    docs: DataFrame,
    carry: Sequence[str],
    text_col: str,
    fields: Sequence[StructField],
    make: Callable[[], Callable[[pa.Array], list[pa.Array]]],
) -> DataFrame:
    """Apply a function of many texts to every document, in Arrow batches.

    ``make`` runs once per task and returns the function: an Arrow array of texts
    to one array per entry of ``fields``.  The result has the columns of ``carry``
    in a struct named ``row``, so no name of the input can clash with ``fields``.
    """
    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), F.col(f"`{text_col}`").cast("string").alias("text"))
    schema = StructType([source.schema["row"], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for whole in batches:
            for batch in slices(whole, 1):
                yield pa.RecordBatch.from_arrays([batch.column(0), *work(batch.column(1))], names=schema.names)

    return source.mapInArrow(run, schema)

"""CSV landing zone: land feeds as CSV, scan the landing area, read dirty CSV.

Each feed lands in a folder of its own (``<name>.csv``), as versions of a
versioned table: a new landing replaces the old one for every reader, and an
empty batch lands nothing, so the earlier landing stays current.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType, StructField, StructType, TimestampType

from pitwall.functions.columns import null_tokens_to_null
from pitwall.sources import versioned
from pitwall.sources.conform import conform_schema

#: Writer and reader options of the landing CSV: a header row, quotes escaped
#: by doubling them (so texts with commas, quotes or JSON survive), and no
#: trimming: Spark's writer would otherwise drop a name's trailing spaces.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Text may hold line breaks.  Such files can't be split, so their size is bounded.
    "multiLine": "true",
    "maxRecordsPerFile": "500000",
}

MALFORMED_COLUMN = "_malformed"


def land_csv(df: DataFrame, path: str) -> str | None:
    """Land ``df`` as the current CSV of one feed; an empty batch lands nothing.

    Returns the new version's folder, or None when the batch was empty (its
    write is left uncommitted, so the earlier landing stays current).
    """
    return versioned.write_version(df, path, fmt="csv", options=CSV_OPTIONS, skip_empty=True)


def _text_schema(schema: StructType, extra: list[str] | None = None) -> StructType:
    fields = [StructField(f.name, StringType(), True) for f in schema.fields]
    fields += [StructField(n, StringType(), True) for n in extra or []]
    return StructType(fields)


def _typed(text: DataFrame, schema: StructType) -> DataFrame:
    cleaned = text.select(*[null_tokens_to_null(f.name).alias(f.name) for f in schema.fields])
    return conform_schema(cleaned, schema)


def read_landed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The current landing of a feed with its declared types.

    Values are read as text, missing-value tokens become null, and text is then
    converted to the declared types (unconvertible values become null).
    """
    latest = versioned.latest_version(spark, path)
    if latest is None:
        return None
    text = spark.read.schema(_text_schema(schema)).options(**CSV_OPTIONS).csv(
        versioned.version_path(path, latest[0])
    )
    return _typed(text, schema)


def scan_csv_tolerant(spark: SparkSession, csv_path: str, schema: StructType, header: bool = True) -> DataFrame:
    """Read CSV that has rows with too many or too few fields.

    Rows are read as text.  Spark pads a short row with nulls and gives the text of
    each row whose number of fields is wrong; a row is skipped when that text has
    more fields than declared, counting the commas outside quotes.  (Spark's
    drop-malformed mode would also drop short rows.)
    """
    text = (
        spark.read.schema(_text_schema(schema, [MALFORMED_COLUMN]))
        .options(**CSV_OPTIONS)
        .option("header", str(header).lower())
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", MALFORMED_COLUMN)
        .csv(csv_path)
    )
    unquoted = F.regexp_replace(MALFORMED_COLUMN, '"[^"]*+"', "")
    padded = F.col(schema.fieldNames()[-1]).isNull() & (F.regexp_count(unquoted, F.lit(",")) < len(schema.fields))
    kept = text.filter(F.col(MALFORMED_COLUMN).isNull() | padded)
    return _typed(kept, schema)


def landed_objects(spark: SparkSession, root: str) -> list[str]:
    """Names of the landed objects (folders) directly under ``root``.

    The listing comes from Spark's file index over the manifests, so it works on
    any file system the cluster reads.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "false")
        .load(f"{root}/*/{versioned.MANIFEST}")
        .select(F.regexp_extract("path", r"/([^/]+)/" + versioned.MANIFEST + "/", 1).alias("name"))
        .distinct()
    )
    return sorted(r["name"] for r in listing.collect())


def scan_landing(spark: SparkSession, root: str, staged_root: str) -> DataFrame:
    """Stage every landed object as a table under ``staged_root``.

    Returns one row per object: table name (text before the first dot), rows staged,
    and the header's column names joined by commas.

    Column types are inferred from the text; instants are left as text by
    giving the reader a timestamp pattern they do not match.
    """
    rows = []
    for name in landed_objects(spark, root):
        latest = versioned.latest_version(spark, f"{root}/{name}")
        if latest is None:
            continue
        table = (
            spark.read.options(**CSV_OPTIONS)
            .option("inferSchema", "true")
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .option("enableDateTimeParsingFallback", "false")
            .option("preferDate", "false")
            .csv(versioned.version_path(f"{root}/{name}", latest[0]))
        )
        table_name = name.split(".", 1)[0]
        versioned.write_version(table, f"{staged_root}/{table_name}")
        rows.append(
            versioned.read_latest(spark, f"{staged_root}/{table_name}").agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(table_name).alias("table_name"),
                "row_count",
                F.lit(",".join(table.columns)).alias("columns"),
            )
        )
    if not rows:
        return spark.createDataFrame([], "table_name string, row_count bigint, columns string")
    result = rows[0]
    for part in rows[1:]:
        result = result.unionByName(part)
    return result


def load_landing_zone(spark: SparkSession, root: str, staged_root: str, schemas: dict[str, StructType]) -> dict[str, DataFrame]:
    """Load every landed object into a staging table with its declared types.

    A table is named by the text before the object's first dot; ``schemas`` gives its
    columns.  Each load replaces the earlier table whole.  Returns the tables read back.
    """
    loaded = {}
    for name in landed_objects(spark, root):
        table_name = name.split(".", 1)[0]
        landed = read_landed_csv(spark, f"{root}/{name}", schemas[table_name])
        if landed is not None:
            versioned.replace_table(landed, f"{staged_root}/{table_name}")
            loaded[table_name] = versioned.read_latest(spark, f"{staged_root}/{table_name}")
    return loaded


def _exact_text(name: str, kind: DataType) -> Column:
    """A column's values as texts that are equal only for equal values.

    -0 is written as 0, and an instant as microseconds, since a local time can come twice.
    """
    value = F.col(name)
    if isinstance(kind, (DoubleType, FloatType)):
        value = value + F.lit(0.0)
    elif isinstance(kind, TimestampType):
        value = F.unix_micros(value)
    return value.cast("string")


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, filled values and distinct values of every column of some tables.

    Every value becomes a short row of its own before values are counted: distinct counts
    over the table's own rows would keep one entry as wide as the table for each value.
    Columns may have any type that CSV can hold.
    """
    parts = []
    for name, table in tables.items():
        texts = table.select(*[_exact_text(f.name, f.dataType).alias(str(i)) for i, f in enumerate(table.schema.fields)])
        values = texts.unpivot([], texts.columns, "place", "value").groupBy("place", "value").agg(F.count(F.lit(1)).alias("repeats"))

        def rows(which: Column) -> Column:
            return F.coalesce(F.sum(F.when(which, F.col("repeats"))), F.lit(0))

        filled = [(F.col("place") == str(i)) & F.col("value").isNotNull() for i in range(len(table.columns))]
        counts = values.agg(rows(F.col("place") == "0").alias("row_count"), *[
            F.struct(F.lit(c).alias("column_name"), rows(is_filled).alias("filled"), F.count_if(is_filled).alias("distinct_values")).alias(f"c{i}")
            for i, (c, is_filled) in enumerate(zip(table.columns, filled, strict=True))
        ])
        columns = F.explode(F.array(*[f"c{i}" for i in range(len(table.columns))])).alias("column")
        parts.append(counts.select(F.lit(name).alias("table_name"), "row_count", columns).select(
            "table_name", "column.column_name", "row_count", "column.filled", "column.distinct_values"))
    return reduce(DataFrame.unionByName, parts)

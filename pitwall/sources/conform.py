"""Give loaded feeds their declared names, columns and types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, ShortType, StringType, StructType

from pitwall.functions.columns import text_to_integral

_INTEGRAL = {IntegerType(): "int", LongType(): "bigint", ShortType(): "smallint"}


def convert(c: Column, source: DataType, target: DataType) -> Column:
    """Convert a column to ``target``; values that do not convert become null.

    Integer text may carry a decimal form (``'3.0'``, as nullable integers are
    landed); a real fraction in an integer column gives null, not an error.
    """
    if source == target:
        return c
    if target in _INTEGRAL:
        return text_to_integral(c.cast("string") if source != StringType() else c, _INTEGRAL[target])
    return c.try_cast(target)


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """The declared columns in declared order; absent columns are typed nulls."""
    present = {f.name: f.dataType for f in df.schema.fields}
    columns = []
    for field in schema.fields:
        if field.name in present:
            columns.append(convert(F.col(field.name), present[field.name], field.dataType).alias(field.name))
        else:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*columns)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Every column renamed to its lower-case form, order kept.

    Two names that lower-case alike would silently merge downstream, so they
    are rejected here.
    """
    lowered = [c.lower() for c in df.columns]
    clashes = sorted({n for n in lowered if lowered.count(n) > 1})
    if clashes:
        raise ValueError(f"columns collide when lower-cased: {clashes}")
    return df.toDF(*lowered)

"""Column expressions shared by the operators.

All are built-in Spark expressions, so they run inside whole-stage code
generation and never call Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Championship points for finishing positions 1 to 10; every other position
#: scores nothing.  There are no sprint, fastest-lap or shared points.
POINTS_BY_POSITION = [25, 18, 15, 12, 10, 8, 6, 4, 2, 1]

#: Text tokens that a landed CSV uses for a missing value.
NULL_TOKENS = ["", "NA", "N/A", "NULL", "null", "nan", "NaN", "None"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def points_for_position(position: str | Column) -> Column:
    """Points scored by a finishing position (an ``int`` column, 0 when unplaced)."""
    pos = col(position)
    expr = None
    for place, points in enumerate(POINTS_BY_POSITION, start=1):
        expr = (F.when(pos == place, F.lit(points)) if expr is None
                else expr.when(pos == place, F.lit(points)))
    return expr.otherwise(F.lit(0)).cast("int")


def iso_date_part(text: str | Column) -> Column:
    """Calendar date of ISO text, read from the text before the first ``T``.

    Splitting the text keeps the local date: casting to a timestamp first would
    move a late-evening local start across midnight.  A year or month alone is no date.
    """
    day = F.split_part(col(text), F.lit("T"), F.lit(1))
    return F.when(day.rlike(r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}\s*$"), F.try_to_date(day))


def iso_time_part(text: str | Column) -> Column:
    """The time text after the first ``T`` (up to any next ``T``), offset kept."""
    return F.split_part(col(text), F.lit("T"), F.lit(2))


def instant(text: str | Column) -> Column:
    """ISO-8601 text with an offset read as an instant; unreadable text is null."""
    return col(text).try_cast("timestamp")


def utc_midnight(day: dt.date) -> Column:
    """Literal instant for 00:00:00 UTC of ``day``."""
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def null_if_nan_text(c: str | Column) -> Column:
    """The exact text ``nan`` (a missing object as landed) becomes null."""
    c = col(c)
    return F.when(c == F.lit("nan"), F.lit(None).cast("string")).otherwise(c)


def null_tokens_to_null(c: str | Column, tokens: list[str] | None = None) -> Column:
    """Landed CSV text with a missing-value token becomes null."""
    c = col(c)
    return F.when(c.isin(tokens or NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def text_to_integral(c: str | Column, type_name: str) -> Column:
    """Text to an integer type; ``'3.0'`` gives 3, fractions and junk give null."""
    dec = col(c).try_cast("decimal(38,10)")
    return F.when(dec == F.floor(dec), dec.try_cast(type_name))


def nulls_last_key(c: str | Column) -> list[Column]:
    """Two comparable fields that order ``c`` ascending with nulls last."""
    c = col(c)
    return [c.isNull(), c]

"""Type-2 history of the driver dimension ("check" snapshots).

A snapshot run compares the source with the history's open rows (``valid_to``
null) on a key and a list of check columns:

* unseen keys (and null keys) are inserted as open rows;
* when check columns other than the key are given, a key whose checked values
  differ (null-safe) has its open row closed at the run time and a new row
  opened;
* vanished keys and unchanged keys are left as they are.

When the only check column is the key itself (the dimension as configured), no
change can ever be seen, so later runs only add rows of unseen keys, repeats
included.  Each run returns the complete new history; the caller stores it as a
new version, so the version it read is never overwritten.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.functions.columns import nulls_last_key

META_COLUMNS = ["updated_at", "valid_from", "valid_to"]


def _run_literal(run_ts: dt.datetime) -> F.Column:
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
    return F.lit(run_ts).cast("timestamp")


def _opened(source: DataFrame, columns: list[str], key: str, run_ts: dt.datetime, with_scd_id: bool) -> DataFrame:
    ts = _run_literal(run_ts)
    extra = []
    if with_scd_id:
        # Unique per key and run: a digest of the key text and the run instant
        # (epoch microseconds, so it does not depend on the session time zone).
        extra.append(F.md5(F.concat_ws("|", F.coalesce(F.col(key).cast("string"), F.lit("")),
                                       F.unix_micros(ts).cast("string"))).alias("scd_id"))
    return source.select(
        *columns, *extra,
        ts.alias("updated_at"), ts.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
    )


def snapshot(
    history: DataFrame | None,
    source: DataFrame,
    key: str,
    check_cols: list[str],
    run_ts: dt.datetime,
    columns: list[str] | None = None,
    with_scd_id: bool = True,
) -> DataFrame:
    """The history after one snapshot run of ``source`` at ``run_ts``."""
    columns = columns or [c for c in source.columns]
    if history is None:
        return _opened(source, columns, key, run_ts, with_scd_id)

    open_rows = history.filter(F.col("valid_to").isNull())
    open_keys = open_rows.select(F.col(key).alias("_open_key")).distinct()
    unseen = source.join(open_keys, F.col(key) == F.col("_open_key"), "left_anti")
    checked = [c for c in check_cols if c != key]
    if not checked:
        return history.unionByName(_opened(unseen, columns, key, run_ts, with_scd_id))

    # A source key whose checked values differ from its open row.
    current = open_rows.select(
        F.col(key).alias("_open_key"), *[F.col(c).alias(f"_open_{c}") for c in checked]
    )
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_open_{c}")) for c in checked])
    changed_keys = (
        source.join(current, F.col(key) == F.col("_open_key"), "inner")
        .filter(~same)
        .select(F.col(key).alias("_changed_key"))
        .distinct()
    )
    changed_source = source.join(changed_keys, F.col(key) == F.col("_changed_key"), "left_semi")
    ts = _run_literal(run_ts)
    is_changed_open = F.col("valid_to").isNull() & F.col("_changed_key").isNotNull()
    kept = history.join(changed_keys, F.col(key) == F.col("_changed_key"), "left").select(
        *[c for c in history.columns if c != "valid_to"],
        F.when(is_changed_open, ts).otherwise(F.col("valid_to")).alias("valid_to"),
    ).select(*history.columns)
    opened = _opened(unseen.unionByName(changed_source), columns, key, run_ts, with_scd_id)
    return kept.unionByName(opened)


def current_versions(history: DataFrame) -> DataFrame:
    """Rows whose validity has not ended."""
    return history.filter(F.col("valid_to").isNull())


def latest_row_per_driver(drivers: DataFrame) -> DataFrame:
    """One source row per non-null driver number: the row of the greatest
    session key, then the least full name, team name and photo (nulls last).

    A grouped ``min`` over an ordering struct, combined map-side.
    """
    order = [(F.lit(0) - F.col("session_key")).alias("neg_session")]
    for c in ("full_name", "team_name", "headshot_url"):
        is_null, value = nulls_last_key(c)
        order += [is_null.alias(f"{c}_missing"), value.alias(f"{c}_key")]
    payload = [F.col(c) for c in schemas.DRIVER_COLUMNS if c != "driver_number"]
    picked = drivers.filter(F.col("driver_number").isNotNull()).groupBy("driver_number").agg(
        F.min(F.struct(*order, *payload)).alias("pick")
    )
    return picked.select(
        *[F.col("driver_number") if c == "driver_number" else F.col(f"pick.{c}").alias(c)
          for c in schemas.DRIVER_COLUMNS]
    )

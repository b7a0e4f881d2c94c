"""Data-quality checks run on the built models after each build.

Each check reports offending values or a count of offending rows, and a rule
passes when its count is zero.  Null passes every check except not-null.
Unique and accepted-values rules count offending *values*; not-null,
relationship and non-negative rules count offending *rows*.

Row-count rules of one model are evaluated together: a single conditional
aggregate counts every rule's failures by the parents' keys, and these few counts
are left-joined to the distinct keys of the parents.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    model: str
    test: str
    column: str
    parent_model: str | None = None
    parent_column: str | None = None

    @property
    def parent(self) -> str | None:
        return f"{self.parent_model}.{self.parent_column}" if self.parent_model else None


#: Positions a race result may hold.
ACCEPTED_POSITIONS = list(range(1, 21))

#: The 22 rules run after each build, in report order.
RULES: list[Rule] = [
    Rule("dim_driver", "unique", "driver_number"),
    Rule("dim_driver", "not_null", "driver_number"),
    Rule("dim_meeting", "unique", "meeting_key"),
    Rule("dim_session", "unique", "session_key"),
    Rule("dim_session", "not_null", "session_key"),
    Rule("fastest_lap", "not_null", "meeting_key"),
    Rule("fastest_lap", "non_negative", "speed"),
    Rule("fastest_lap", "relationships", "driver_number", "dim_driver", "driver_number"),
    Rule("fastest_lap", "relationships", "meeting_key", "dim_meeting", "meeting_key"),
    Rule("laps_data", "not_null", "lap_number"),
    Rule("laps_data", "not_null", "meeting_key"),
    Rule("laps_data", "non_negative", "st_speed"),
    Rule("laps_data", "non_negative", "lap_duration"),
    Rule("laps_data", "non_negative", "lap_number"),
    Rule("laps_data", "relationships", "driver_number", "dim_driver", "driver_number"),
    Rule("laps_data", "relationships", "meeting_key", "dim_meeting", "meeting_key"),
    Rule("race_result", "not_null", "meeting_key"),
    Rule("race_result", "relationships", "driver_number", "dim_driver", "driver_number"),
    Rule("race_result", "relationships", "meeting_key", "dim_meeting", "meeting_key"),
    Rule("race_result", "accepted_values", "position"),
    Rule("weather_data", "non_negative", "wind_speed"),
    Rule("weather_data", "non_negative", "wind_direction"),
]

ROW_TESTS = ("not_null", "non_negative", "relationships")
_RESULT_SCHEMA = "model string, test string, column_name string, failures bigint"


def _is_broken(rule: Rule) -> Column:
    """Whether a row breaks a rule that looks at one value only."""
    value = F.col(rule.column)
    if rule.test == "not_null":
        return value.isNull()
    if rule.test == "non_negative":
        return value < 0
    return value.isNotNull() & ~value.isin(ACCEPTED_POSITIONS)


def _with_parents(df: DataFrame, rules: list[Rule], tables: dict[str, DataFrame]) -> tuple[DataFrame, dict[Rule, Column]]:
    """``df`` joined to its parents' keys, and whether a row breaks each relationship."""
    orphaned = {}
    for i, rule in enumerate(r for r in rules if r.test == "relationships"):
        key = f"_parent_{i}"
        parents = tables[rule.parent_model].select(F.col(rule.parent_column).alias(key)).distinct()
        df = df.join(parents, F.col(rule.column) == F.col(key), "left")
        orphaned[rule] = F.col(rule.column).isNotNull() & F.col(key).isNull()
    return df, orphaned


def _row_rule_counts(model: str, df: DataFrame, rules: list[Rule], tables: dict[str, DataFrame]) -> DataFrame:
    """Failure counts of one model's row rules, from one pass over its rows.

    Rows are counted by their parents' keys first, so only the few keys are joined.
    """
    plain = {r: f"_broken_{i}" for i, r in enumerate(rules) if r.test != "relationships"}
    keys = [r.column for r in rules if r.test == "relationships"]
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(_is_broken(r)).alias(c) for r, c in plain.items()])
    grouped, orphaned = _with_parents(grouped, rules, tables)
    failures = [F.sum(plain[r]) if r in plain else F.sum(F.when(orphaned[r], F.col("_rows"))) for r in rules]
    return grouped.agg(*[F.coalesce(f, F.lit(0)).alias(f"c{i}") for i, f in enumerate(failures)]).select(
        F.inline(F.array(*[
            F.struct(F.lit(model).alias("model"), F.lit(rule.test).alias("test"),
                     F.lit(rule.column).alias("column_name"),
                     F.col(f"c{i}").cast("bigint").alias("failures"))
            for i, rule in enumerate(rules)
        ]))
    )


def mark_broken(model: str, tables: dict[str, DataFrame], keep_least: str | None = None) -> DataFrame:
    """One model's rows with ``broken_rules``: the rules that the row breaks, perhaps none.

    Of rows that share a value which must be unique, the one with the least
    ``keep_least`` breaks nothing.  Only dimensions have such rules, and a value's rows
    are few.  Parents are looked up in ``tables``.
    """
    rules = [r for r in RULES if r.model == model]
    df = tables[model]
    columns = df.columns
    broken = {r: _is_broken(r) for r in rules if r.test not in ("relationships", "unique")}
    for i, rule in enumerate(r for r in rules if r.test == "unique"):
        order = Window.partitionBy(rule.column).orderBy(F.asc_nulls_last(keep_least or rule.column))
        df = df.withColumn(f"_copy_{i}", F.row_number().over(order))
        broken[rule] = F.col(rule.column).isNotNull() & (F.col(f"_copy_{i}") > 1)
    df, orphaned = _with_parents(df, rules, tables)
    names = [F.when(c, F.lit(f"{r.test} {r.column}")) for r, c in (broken | orphaned).items()]
    return df.select(*columns, F.array_compact(F.array(*names)).alias("broken_rules"))


def _duplicates(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column).count()
        .filter(F.col("count") > 1)
    )


def _unique_rows(rule: Rule, tables: dict[str, DataFrame]) -> DataFrame:
    return _duplicates(tables[rule.model], rule.column).select(
        F.lit(rule.model).alias("model"),
        F.lit(rule.column).alias("column_name"),
        F.col(rule.column).cast("string").alias("value"),
        F.col("count").cast("bigint").alias("occurrences"),
    )


def accepted_values_failures(tables: dict[str, DataFrame]) -> DataFrame:
    """Race result positions outside 1-20, with how many rows hold each."""
    return (
        tables["race_result"]
        .filter(F.col("position").isNotNull() & ~F.col("position").isin(ACCEPTED_POSITIONS))
        .groupBy("position")
        .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
    )


def _row_rules(tables: dict[str, DataFrame], tests: tuple[str, ...]) -> DataFrame:
    by_model: dict[str, list[Rule]] = {}
    for rule in RULES:
        if rule.test in tests:
            by_model.setdefault(rule.model, []).append(rule)
    parts = [_row_rule_counts(m, tables[m], rules, tables) for m, rules in by_model.items()]
    return reduce(DataFrame.unionByName, parts)


def unique_failures(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values that occur more than once, per uniqueness rule."""
    parts = [_unique_rows(r, tables) for r in RULES if r.test == "unique"]
    return reduce(DataFrame.unionByName, parts)


def not_null_failures(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows with a null in each required column; one row per rule."""
    return _row_rules(tables, ("not_null",)).select("model", "column_name", "failures")


def non_negative_failures(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows below zero in each checked column; zero and null pass."""
    return _row_rules(tables, ("non_negative",)).select("model", "column_name", "failures")


def relationship_failures(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-null key has no parent; repeated child rows each count."""
    parents = {(r.model, r.column): r.parent for r in RULES if r.test == "relationships"}
    counted = _row_rules(tables, ("relationships",))
    parent_col = None
    for (model, column), parent in parents.items():
        cond = (F.col("model") == model) & (F.col("column_name") == column)
        parent_col = (F.when(cond, F.lit(parent)) if parent_col is None
                      else parent_col.when(cond, F.lit(parent)))
    return counted.select("model", "column_name", parent_col.alias("parent"), "failures")


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """All 22 rules with their failure count and whether each passed."""
    row_counts = _row_rules(tables, ROW_TESTS)
    value_counts = [
        _duplicates(tables[r.model], r.column).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(r.model).alias("model"), F.lit("unique").alias("test"),
            F.lit(r.column).alias("column_name"), F.col("failures").cast("bigint"))
        for r in RULES if r.test == "unique"
    ]
    value_counts.append(
        accepted_values_failures(tables).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit("race_result").alias("model"), F.lit("accepted_values").alias("test"),
            F.lit("position").alias("column_name"), F.col("failures").cast("bigint"))
    )
    report = reduce(DataFrame.unionByName, [row_counts, *value_counts])
    return report.withColumn("passed", F.col("failures") == 0)


def verdict(report: DataFrame) -> DataFrame:
    """One row summarising a quality report: rules, failed rules, failures, passed."""
    return report.agg(
        F.count(F.lit(1)).cast("bigint").alias("rules"),
        F.count(F.when(F.col("failures") > 0, 1)).cast("bigint").alias("failed_rules"),
        F.coalesce(F.sum("failures"), F.lit(0)).cast("bigint").alias("failures"),
    ).withColumn("passed", F.col("failed_rules") == 0)

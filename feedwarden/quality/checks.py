"""Single-table data quality checks. Each is a set of aggregates, so any number of them run in a single pass."""

import operator
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.times import as_timestamp_column, parse_time

_MICROS_PER_HOUR = 3_600_000_000


@dataclass(frozen=True)
class Check:
    """A data quality check defined by aggregate expressions.

    ``observed`` is the count the result is based on, ``message`` describes that count, and ``measures`` holds
    the supporting metrics.
    """

    name: str
    passed: Column
    observed: Column
    message: str
    measures: dict[str, Column]


def row_count_range(min_rows: int = 0, max_rows: int | None = None) -> Check:
    """Check that the row count is within inclusive bounds."""
    row_count = F.count("*")
    passed = (
        row_count >= min_rows
        if max_rows is None
        else row_count.between(min_rows, max_rows)
    )
    expected = (
        f"at least {min_rows}" if max_rows is None else f"{min_rows} to {max_rows}"
    )
    return Check(
        "row_count_range",
        passed,
        row_count,
        f"rows, expected {expected}",
        {"row_count": row_count},
    )


def not_null(*columns: str, threshold: float = 0.0) -> Check:
    """Check that each column's null ratio is at most ``threshold``. An empty table passes."""
    null_counts = [F.count_if(F.isnull(column)) for column in columns]
    max_null_ratio = F.array_max(F.array(*null_counts)) / F.greatest(
        F.count("*"), F.lit(1)
    )
    metrics = {
        "column_name": F.lit(", ".join(columns)),
        "threshold": F.lit(float(threshold)),
        "total_rows": F.count("*"),
        "null_count": sum(null_counts),
        "null_ratio": max_null_ratio,
    }
    if len(columns) > 1:
        metrics["nulls_per_column"] = F.struct(
            *_alias_metrics(dict(zip(columns, null_counts)))
        )
    message = f"nulls in {', '.join(columns)}, allowed share {threshold:g}"
    return Check(
        "not_null", max_null_ratio <= threshold, sum(null_counts), message, metrics
    )


def unique(*columns: str, allow_null: bool = True) -> Check:
    """Check that the columns form a unique key, treating nulls as equal. Null keys fail unless ``allow_null``."""
    distinct_keys = F.count_distinct(F.struct(*columns))
    duplicates = F.count("*") - distinct_keys
    null_keys = F.count_if(reduce(operator.or_, map(F.isnull, columns)))
    metrics = {
        "total_rows": F.count("*"),
        "distinct_keys": distinct_keys,
        "duplicates": duplicates,
        "null_keys": null_keys,
        "is_unique": duplicates == 0,
    }
    violation_count = duplicates if allow_null else duplicates + null_keys
    message = f"{'repeated' if allow_null else 'repeated or null'} keys in {', '.join(columns)}"
    return Check("unique", violation_count == 0, violation_count, message, metrics)


def _is_not_in_set(column: str, allowed: Collection) -> Column:
    is_allowed = F.col(column).isin([value for value in allowed if value is not None])
    return F.when(F.isnull(column), None not in allowed).otherwise(~is_allowed)


def values_in_set(column: str, allowed: Collection) -> Check:
    """Check that every value is in ``allowed``. Nulls pass only if it contains ``None``.

    Use ``count_invalid_values`` to list the values that fail.
    """
    is_invalid = _is_not_in_set(column, allowed)
    invalid_count = F.count_if(is_invalid)
    example = F.min(F.when(is_invalid, F.col(column).cast("string")))
    metrics = {
        "column_name": F.lit(column),
        "invalid_rows": invalid_count,
        "example": example,
    }
    return Check(
        "values_in_set",
        invalid_count == 0,
        invalid_count,
        f"rows with an unexpected {column}",
        metrics,
    )


def in_range(column: str, low: float | None = None, high: float | None = None) -> Check:
    """Check that every non-null value is within inclusive bounds. ``None`` leaves that side unbounded."""
    below = F.count_if(F.col(column) < F.lit(low))
    above = F.count_if(F.col(column) > F.lit(high))
    metrics = {
        "column_name": F.lit(column),
        "checked_rows": F.count(column),
        "below_range": below,
        "above_range": above,
    }
    return Check(
        "range",
        below + above == 0,
        below + above,
        f"values of {column} out of range",
        metrics,
    )


def _to_timestamp(column: str) -> Column:
    """Convert timestamps, dates, ISO strings or epoch seconds to timestamps. Values without a time zone are UTC."""
    text = F.col(column).cast("string")
    epoch_micros = (text.try_cast("decimal(18, 6)") * 1_000_000).cast("bigint")
    parsed = F.coalesce(parse_time(text), F.timestamp_micros(epoch_micros))
    return F.when(
        F.typeof(column) == "timestamp", F.col(column).try_cast("timestamp")
    ).otherwise(parsed)


def freshness(column: str, as_of: datetime, max_age_hours: float = 24) -> Check:
    """Check that the latest value is at most ``max_age_hours`` older than ``as_of``. Fails if there are no values."""
    latest = F.max(_to_timestamp(column))
    age_hours = (
        F.unix_micros(as_timestamp_column(as_of)) - F.unix_micros(latest)
    ) / _MICROS_PER_HOUR
    passed = F.coalesce(age_hours <= max_age_hours, F.lit(False))
    message = f"hours since the latest {column}, allowed {max_age_hours:g}"
    return Check(
        "freshness",
        passed,
        F.ceil(age_hours),
        message,
        {"latest_at": latest, "age_hours": age_hours},
    )


def has_columns(
    actual: Collection[str], expected: Collection[str], allow_extra: bool = True
) -> Check:
    """Check that ``actual`` includes the ``expected`` column names. Case-sensitive; ignores types and order."""
    missing = sorted(set(expected) - set(actual))
    extra = sorted(set(actual) - set(expected))
    mismatches = missing if allow_extra else missing + extra
    metrics = {
        "missing_columns": F.lit(missing).cast("array<string>"),
        "extra_columns": F.lit(extra).cast("array<string>"),
    }
    return Check(
        "schema_matches",
        F.lit(not mismatches),
        F.lit(len(mismatches)),
        "columns missing or unexpected",
        metrics,
    )


def no_rows_matching(name: str, condition: Column) -> Check:
    """Check that no row matches ``condition``. Use this to define custom rules."""
    match_count = F.count_if(condition)
    return Check(
        name, match_count == 0, match_count, name.replace("_", " "), {name: match_count}
    )


def _aggregate_check_results(df: DataFrame, results: Sequence[Column]) -> DataFrame:
    return df.agg(F.array(*results).alias("results")).select(F.inline_outer("results"))


def _alias_metrics(metrics: dict[str, Column]) -> list[Column]:
    return [metric.alias(name) for name, metric in metrics.items()]


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run the checks and return a report with one row per check.

    The columns are ``check_no``, ``check_name``, ``passed``, ``observed``, ``message`` and JSON ``details``.
    """
    return _aggregate_check_results(
        df,
        [
            F.struct(
                F.lit(check_no).alias("check_no"),
                F.lit(check.name).alias("check_name"),
                check.passed.alias("passed"),
                check.observed.cast("bigint").alias("observed"),
                F.format_string("%s %s", check.observed, F.lit(check.message)).alias(
                    "message"
                ),
                F.to_json(
                    F.struct(*_alias_metrics(check.measures)), {"timeZone": "UTC"}
                ).alias("details"),
            )
            for check_no, check in enumerate(checks, start=1)
        ],
    )


def compute_metrics_per_check(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its metrics as typed columns, plus ``passed``. Checks must be of the same type."""
    return _aggregate_check_results(
        df,
        [
            F.struct(*_alias_metrics(check.measures), check.passed.alias("passed"))
            for check in checks
        ],
    )


def compute_combined_metrics(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Combine the metrics from checks of different types into one row, with an overall ``passed`` flag."""
    all_passed = reduce(operator.and_, (check.passed for check in checks))
    return df.agg(
        *(metric for check in checks for metric in _alias_metrics(check.measures)),
        all_passed.alias("passed"),
    )


def with_summary(report: DataFrame) -> DataFrame:
    """Add the totals and pass rate to every row of a report. The report is small, with one row per check."""
    total = F.count("*").cast("int")
    passed = F.count_if("passed").cast("int")
    summary = {
        "total_checks": total,
        "passed_checks": passed,
        "failed_checks": total - passed,
        "pass_rate": F.try_divide(passed, total),
    }
    aggregated_df = report.agg(
        F.collect_list(F.struct("*")).alias("results"), *_alias_metrics(summary)
    )
    return aggregated_df.select(F.inline("results"), *summary)


def count_invalid_values(df: DataFrame, column: str, allowed: Collection) -> DataFrame:
    """Return the row count for each value that is not in ``allowed``."""
    invalid_df = df.filter(_is_not_in_set(column, allowed))
    return invalid_df.groupBy(F.col(column).alias("invalid_value")).agg(
        F.count("*").alias("row_count")
    )


def check_period_changes(
    df: DataFrame, period_col: str, metrics: Sequence[str], max_change: float = 0.2
) -> DataFrame:
    """Return each metric's period-over-period change and whether it is within ``max_change``.

    ``df`` is a summary with one row per period. ``max_change`` is a fraction of the previous value.
    """
    unpivoted_df = df.unpivot(period_col, list(metrics), "metric", "current_value")
    window = Window.partitionBy("metric").orderBy(period_col)
    lagged_df = unpivoted_df.withColumn(
        "previous", F.lag(F.struct("current_value")).over(window)
    ).dropna(subset="previous")
    previous = F.col("previous.current_value")
    delta = F.col("current_value") - F.col("previous.current_value")
    return lagged_df.select(
        period_col,
        "metric",
        previous.alias("previous_value"),
        "current_value",
        delta.alias("step_change"),
        (F.abs(delta) <= F.abs(previous) * F.lit(Decimal(str(max_change)))).alias(
            "passed"
        ),
    )

"""Timestamped check results for every registry snapshot, used to track data quality across runs."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.times import SECONDS_PER_HOUR
from feedwarden.sources.feeds import deduplicate_records, parse_package_records

_REQUIRED_COLUMNS = ("package_id", "name")


@dataclass(frozen=True)
class SnapshotThresholds:
    """Thresholds for a snapshot's page count, null ratio per required column, and freshness."""

    min_rows: int = 1
    max_rows: int | None = None
    max_null_share: float = 0.0
    max_age_hours: float = 24.0


def _compute_snapshot_metrics(pages: DataFrame) -> DataFrame:
    """Compute one row of metrics per snapshot in a single pass. Empty pages have a null ``list_position``."""
    columns = (*_REQUIRED_COLUMNS, "updated_at")
    records = deduplicate_records(
        parse_package_records(pages, columns, keep_empty=True), *columns
    )
    is_record = F.isnotnull("list_position")
    return records.groupBy(F.col("fetched_at").alias("checked_at")).agg(
        F.count_if(F.coalesce("list_position", F.lit(0)) == 0).alias("pages"),
        F.count("list_position").alias("total_rows"),
        F.count_distinct(F.when(is_record, F.struct("package_id"))).alias(
            "distinct_values"
        ),
        *(
            F.count_if(is_record & F.isnull(name)).alias(f"null_{name}s")
            for name in _REQUIRED_COLUMNS
        ),
        F.max("updated_at").alias("latest_update"),
    )


def run_snapshot_checks(
    pages: DataFrame, thresholds: SnapshotThresholds = SnapshotThresholds()
) -> DataFrame:
    """Return five check results per snapshot, with ``observed``, ``threshold``, ``message`` and JSON ``details``."""

    def build_result(
        check: str,
        column: str | None,
        observed: Column,
        threshold: float,
        label: str,
        metric_col: str,
        passed: Column,
    ) -> Column:
        column_name = F.lit(column).cast("string").alias("column_name")
        threshold_cols = (
            F.lit(value).cast("double").alias(key)
            for key, value in asdict(thresholds).items()
        )
        return F.struct(
            F.lit(check).alias("check_name"),
            column_name,
            F.coalesce(passed, F.lit(False)).alias("passed"),
            observed.cast("double").alias("observed"),
            F.lit(float(threshold)).alias("threshold"),
            "total_rows",
            F.format_string(
                f"%s {label}; the threshold is {threshold:g}", observed
            ).alias("message"),
            F.to_json(
                F.struct(column_name, "total_rows", metric_col, *threshold_cols),
                {"timeZone": "UTC"},
            ).alias("details"),
        )

    def check_max(
        check: str,
        column: str,
        observed: Column,
        threshold: float,
        label: str,
        metric_col: str,
    ) -> Column:
        return build_result(
            check, column, observed, threshold, label, metric_col, observed <= threshold
        )

    page_count = F.col("pages")
    total_rows = F.col("total_rows")
    within_bounds = page_count.between(
        thresholds.min_rows, F.coalesce(F.lit(thresholds.max_rows), page_count)
    )
    age_hours = (F.unix_micros("checked_at") - F.unix_micros("latest_update")) / (
        SECONDS_PER_HOUR * 1e6
    )
    results = [
        build_result(
            "row_count_range",
            None,
            page_count,
            thresholds.min_rows,
            "pages",
            "pages",
            within_bounds,
        ),
        check_max(
            "unique",
            "package_id",
            total_rows - F.col("distinct_values"),
            0,
            "repeated ids",
            "distinct_values",
        ),
        check_max(
            "freshness",
            "updated_at",
            age_hours,
            thresholds.max_age_hours,
            "hours without an update",
            "latest_update",
        ),
    ]
    for name in _REQUIRED_COLUMNS:
        null_ratio = F.col(f"null_{name}s") / F.greatest(total_rows, F.lit(1))
        results.append(
            check_max(
                "not_null",
                name,
                null_ratio,
                thresholds.max_null_share,
                "of the rows are null",
                f"null_{name}s",
            )
        )
    return (
        _compute_snapshot_metrics(pages)
        .withColumn("result", F.explode(F.array(*results)))
        .select("checked_at", "result.*")
    )

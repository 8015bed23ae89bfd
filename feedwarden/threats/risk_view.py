"""Combine all risk signals into one row per package."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.times import days_between, as_timestamp_column
from feedwarden.tables.packages import flag_suspicious_patterns
from feedwarden.threats.downloads import detect_velocity_anomalies
from feedwarden.threats.publishers import takeover_signals


def build_risk_view(
    packages: DataFrame, history: DataFrame, counters: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each package's risk flags (pattern flags, then takeover signals) and latest download z-score.

    ``packages`` must have one row per package.
    """
    # Round twice (decimal cast, then round) so that floating-point error cannot affect how exact halves are rounded.
    zscore = F.round(
        F.max_by("download_zscore", "snapshot_date").cast("decimal(20, 9)"), 2
    ).try_cast("decimal(5, 2)")
    latest_zscores = (
        detect_velocity_anomalies(counters)
        .groupBy("package_id")
        .agg(zscore.alias("download_zscore"))
    )
    flags = F.concat("risk_flags", "signal_flags")
    return (
        flag_suspicious_patterns(packages, as_of)
        .join(takeover_signals(history, as_of), "package_id")
        .join(latest_zscores, "package_id", "left")
        .select(
            "package_id",
            "name",
            F.size(flags).alias("risk_score"),
            flags.alias("risk_flags"),
            (F.size(flags) > 0).alias("is_suspicious"),
            "download_zscore",
            "description_changed",
            "publisher_changed",
            days_between(F.col("created_at"), as_of).alias("days_since_creation"),
            as_timestamp_column(as_of).alias("_scored_at"),
        )
    )

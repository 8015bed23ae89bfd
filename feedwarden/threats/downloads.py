"""Detect anomalous or potentially inflated download counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.operators.ordering import get_top_fraction_cutoff
from feedwarden.session import checkpoint


def compute_download_deltas(
    counters: DataFrame,
    key_col: str = "package_id",
    value_col: str = "downloads",
    date_col: str = "snapshot_date",
) -> DataFrame:
    """Return the maximum count per key and date, with the ``download_delta`` from the previous reported date.

    Duplicate reports are aggregated first, so each window partition has at most one row per date.
    """
    daily_counts = counters.groupBy(key_col, date_col).agg(
        F.max(value_col).alias(value_col)
    )
    previous_count = F.lag(value_col).over(
        Window.partitionBy(key_col).orderBy(date_col)
    )
    return daily_counts.withColumn(
        "download_delta", F.try_subtract(value_col, previous_count)
    )


def detect_velocity_anomalies(
    counters: DataFrame,
    key_col: str = "package_id",
    value_col: str = "downloads",
    date_col: str = "snapshot_date",
    threshold: float = 3.0,
) -> DataFrame:
    """Add per-key z-scores to ``compute_download_deltas`` and flag those whose absolute value exceeds ``threshold``.

    Each delta contributes to its own mean and standard deviation, so a z-score above 3 requires at least 11 deltas.
    """
    key_window = Window.partitionBy(key_col)
    delta = F.col("download_delta")
    stddev = F.col("std_delta")
    return (
        compute_download_deltas(counters, key_col, value_col, date_col)
        .withColumns(
            {
                "mean_delta": F.avg(delta).over(key_window),
                "std_delta": F.stddev_samp(delta).over(key_window),
            }
        )
        .withColumn(
            "download_zscore",
            F.when(stddev > 0, (delta - F.col("mean_delta")) / stddev).otherwise(0.0),
        )
        # Round so that floating-point error cannot flag a score exactly at the threshold.
        .withColumn(
            "is_download_anomaly", F.round(F.abs("download_zscore"), 9) > threshold
        )
    )


def unverified_top_decile(packages: DataFrame) -> DataFrame:
    """Return packages in the top download decile whose publisher is unverified. Expects one row per package."""
    columns = ["package_id", "name", "publisher_id", "downloads"]
    packages_with_downloads = checkpoint(
        packages.dropna(subset="downloads").select(*columns, "is_verified")
    )
    cutoff = get_top_fraction_cutoff(
        packages_with_downloads, "downloads", one_in=10
    ).scalar()
    unverified_packages = packages_with_downloads.filter(~F.col("is_verified")).select(
        *columns, cutoff.alias("cutoff")
    )
    return unverified_packages.filter(F.col("downloads") >= F.col("cutoff"))

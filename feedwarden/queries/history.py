"""Jobs and reports for the package history (SCD Type 2) table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedwarden import defaults
from feedwarden.plans.incremental import HISTORY_TABLE, update_package_history
from feedwarden.reports import history as reports
from feedwarden.sources.warehouse import Warehouse
from feedwarden.tables import history
from feedwarden.tables.lake import Lake


def silver_package_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create ``packages_scd`` from all snapshots, or incrementally merge unprocessed pages into it."""
    lake = Lake(spark, data_dir)
    return update_package_history(
        lake.read("packages_raw"),
        Warehouse(spark, output_dir),
        lake.origin(HISTORY_TABLE),
    )


def classify_package_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each package in the latest snapshot as new, changed or unchanged."""
    return history.classify_latest_changes(Lake(spark, data_dir).read("packages_raw"))


def package_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, changed and unchanged packages in each snapshot."""
    records = history.extract_tracked_records(
        Lake(spark, data_dir).read("packages_raw")
    )
    return reports.change_counts(history.sightings(records))


def history_current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of every package in the history table."""
    return reports.current_versions(Lake(spark, data_dir).package_history())


def history_as_of(
    spark: SparkSession, data_dir: str, at: datetime = defaults.HISTORY_AT
) -> DataFrame:
    """Return the point-in-time state of every package as of ``at``."""
    return reports.state_as_of(Lake(spark, data_dir).package_history(), at)


def package_history_lookup(
    spark: SparkSession,
    data_dir: str,
    package_id: str = defaults.PACKAGE_ID,
    at: datetime | str = defaults.HISTORY_AT,
) -> DataFrame:
    """Return all versions of a package, flagging the current version and the one valid as of ``at``."""
    as_of = datetime.fromisoformat(at) if isinstance(at, str) else at
    return reports.get_package_versions(
        Lake(spark, data_dir).package_history(), package_id, as_of
    )


def history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the versions and packages in the history table."""
    return reports.stats(Lake(spark, data_dir).package_history())


def most_changed_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten packages with the most versions."""
    return reports.most_changed(Lake(spark, data_dir).package_history())


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    before: datetime = defaults.DIFF_BEFORE,
    after: datetime = defaults.DIFF_AFTER,
) -> DataFrame:
    """Compare each package's state before and after an event, such as a security incident."""
    return reports.diff_history(Lake(spark, data_dir).package_history(), before, after)


def blocked_package_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of every package that an analyst has ever blocked."""
    lake = Lake(spark, data_dir)
    return reports.blocked_audit_trail(
        lake.package_history(), lake.read("package_reviews")
    )


def package_state_at_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to the package version valid at review time and flag whether it has since changed."""
    lake = Lake(spark, data_dir)
    return reports.state_at_review(lake.package_history(), lake.read("package_reviews"))


def vanished_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return packages delisted from the registry, with the time each was last seen."""
    lake = Lake(spark, data_dir)
    return reports.find_delisted_packages(
        lake.package_history(), lake.read("packages_raw")
    )


def stale_clearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleared packages that have changed since an analyst cleared them."""
    lake = Lake(spark, data_dir)
    return reports.stale_clearances(
        lake.package_history(), lake.read("package_reviews")
    )

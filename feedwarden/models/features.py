"""Feature engineering for the package models. Counts are log-transformed, and every feature is a non-null double."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions import risk
from feedwarden.functions.times import days_between
from feedwarden.operators.joins import skew_safe_join
from feedwarden.session import materialize
from feedwarden.sources.feeds import parse_package_records
from feedwarden.sources.snapshots import latest_fetch_time
from feedwarden.tables.packages import best_records
from feedwarden.threats.downloads import compute_download_deltas

ID_COLUMNS = ["package_id", "name"]


def feature_names(features: DataFrame) -> list[str]:
    """Return the column names of a feature table, excluding the ID columns."""
    return [name for name in features.columns if name not in ID_COLUMNS]


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1.0).otherwise(0.0)


def _log_count(count: Column | str) -> Column:
    return F.log1p(F.greatest(count, F.lit(0)))


def _package_features() -> dict[str, Column]:
    name = F.col("name")
    description = F.col("description")
    age_days = days_between(
        F.coalesce("created_at", "first_seen_at"), F.col("fetched_at")
    )
    return {
        "unverified": _indicator(~F.col("is_verified")),
        "verification_unknown": _indicator(F.isnull("is_verified")),
        "registry_warning": _indicator(F.col("source_flagged")),
        "no_repository": _indicator(F.isnull("repository_url")),
        "no_license": _indicator(F.isnull("license")),
        "crypto_terms": _indicator(
            risk.mentions_crypto(name) | risk.mentions_crypto(description)
        ),
        "non_ascii_name": _indicator(F.octet_length(name) > F.length(name)),
        "short_description": _indicator(risk.is_short(description)),
        "description_length": _log_count(F.length(description)),
        "download_count": _log_count("downloads"),
        "star_count": _log_count("stars"),
        "age": _log_count(age_days),
        "owner_changes": _log_count("publisher_id_changes"),
        "description_changes": _log_count("description_changes"),
        "version_changes": _log_count("version_changes"),
    }


def _with_publisher_features(packages: DataFrame) -> DataFrame:
    """Add the log count of the publisher's other packages and the fraction of them with a registry warning."""
    publisher_stats = packages.groupBy("publisher_id").agg(
        (F.count("*") - 1).alias("siblings"),
        F.sum("registry_warning").alias("warnings"),
    )
    warning_rate = F.try_divide(
        F.col("warnings") - F.col("registry_warning"), "siblings"
    )
    new_cols = {
        "publisher_size": _log_count("siblings"),
        "publisher_warnings": F.coalesce(warning_rate, F.lit(0.0)),
    }
    joined = skew_safe_join(packages, publisher_stats, ["publisher_id"])
    return joined.withColumns(new_cols).drop("publisher_id", "siblings", "warnings")


def registry_features(pages: DataFrame) -> DataFrame:
    """Build metadata, history and publisher features for each package in the latest snapshot."""
    window = Window.partitionBy("package_id").orderBy("fetched_at")
    change_counts = {
        f"{name}_changes": F.count_if(F.col(name) != F.lag(name).over(window)).over(
            window
        )
        for name in ("publisher_id", "description", "version")
    }
    latest_features = (
        best_records(parse_package_records(pages))
        .withColumns(
            change_counts | {"first_seen_at": F.min("fetched_at").over(window)}
        )
        .filter(F.col("fetched_at") == latest_fetch_time(pages))
        .select(
            *ID_COLUMNS,
            "publisher_id",
            *(feature.alias(name) for name, feature in _package_features().items()),
        )
    )
    return _with_publisher_features(materialize(latest_features, "features"))


def with_download_features(features: DataFrame, counters: DataFrame) -> DataFrame:
    """Add each package's largest daily download spike and drop relative to its median; 0 without download data."""
    baseline = F.greatest(F.median("download_delta"), F.lit(0)) + 1
    download_stats = (
        compute_download_deltas(counters)
        .groupBy("package_id")
        .agg(
            (F.max("download_delta") / baseline - 1).alias("download_spike"),
            (-(F.min("download_delta") / baseline)).alias("download_drop"),
        )
    )
    joined = skew_safe_join(features, download_stats, ["package_id"])
    return joined.withColumns(
        {name: _log_count(name) for name in ("download_spike", "download_drop")}
    )

"""Publisher risk metrics, package takeover signals and publisher groups linked by ownership transfers."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.risk import triggered_rule_names
from feedwarden.functions.times import as_timestamp_column
from feedwarden.operators.components import connected_components
from feedwarden.operators.joins import skew_safe_join
from feedwarden.session import materialize


def aggregate_publisher_risk(packages: DataFrame) -> DataFrame:
    """Return each publisher's risk metrics and riskiest package. Expects one scored row per package."""
    downloads = F.coalesce("downloads", F.lit(0))
    # Sorts by risk score descending, then downloads descending (nulls last), then package ID ascending.
    risk_sort_key = F.struct(
        -F.col("risk_score"),
        F.isnull("downloads"),
        F.bitwise_not("downloads"),
        "package_id",
    )
    return packages.groupBy("publisher_id").agg(
        F.count("*").alias("packages"),
        F.count_if("is_suspicious").alias("suspicious_packages"),
        F.sum(downloads).alias("total_downloads"),
        F.sum(F.when(F.col("is_suspicious"), downloads).otherwise(0)).alias(
            "suspicious_downloads"
        ),
        F.avg("risk_score").alias("avg_risk_score"),
        F.min(risk_sort_key)["package_id"].alias("riskiest_package_id"),
    )


def takeover_signals(
    history: DataFrame, as_of: datetime, lookback: timedelta = timedelta(days=14)
) -> DataFrame:
    """Return each package's latest ownership transfer and whether its description changed within ``lookback``."""
    package_window = Window.partitionBy("package_id").orderBy("valid_from")

    def has_changed(column: str) -> Column:
        value = F.coalesce(column, F.lit(""))
        return F.coalesce(value != F.lag(value).over(package_window), F.lit(False))

    transfer = F.struct(
        "valid_from", F.lag("publisher_id").over(package_window).alias("seller")
    )
    versions = history.withColumns(
        {
            "transfer": F.when(has_changed("publisher_id"), transfer),
            "edited": has_changed("description")
            & (F.col("valid_from") >= as_timestamp_column(as_of - lookback)),
        }
    )
    last_transfer = F.max("transfer")
    has_recent_edit = F.bool_or("edited")
    flags = {
        "UNVERIFIED_PUBLISHER": F.bool_or(F.col("is_current") & ~F.col("is_verified")),
        "RECENT_DESCRIPTION_CHANGE": has_recent_edit,
    }
    return versions.groupBy("package_id").agg(
        last_transfer.isNotNull().alias("publisher_changed"),
        last_transfer["valid_from"].alias("last_transfer_at"),
        last_transfer["seller"].alias("previous_publisher_id"),
        has_recent_edit.alias("description_changed"),
        triggered_rule_names(flags).alias("signal_flags"),
    )


def find_transfer_groups(records: DataFrame) -> DataFrame:
    """Group publishers into connected components, linking those that have listed the same package."""
    listings = materialize(
        records.dropna(subset=["package_id", "publisher_id"])
        .groupBy("package_id", "publisher_id")
        .agg(F.bool_or("source_flagged").alias("flagged")),
        "listings",
    )
    packages = listings.groupBy("package_id").agg(
        F.min("publisher_id").alias("anchor"), F.bool_or("flagged").alias("flagged")
    )
    # Link each package's publishers to a single anchor publisher to connect them without generating all pairs.
    edges = skew_safe_join(listings, packages.drop("flagged"), ["package_id"], "inner")
    components = connected_components(edges, "publisher_id", "anchor").toDF(
        "publisher_id", "group_id"
    )

    # Attribute each package only to its anchor publisher to avoid double counting within a group.
    anchor_packages = packages.select(
        F.col("anchor").alias("publisher_id"), F.lit(True).alias("counted"), "flagged"
    )
    publisher_counts = (
        anchor_packages.union(
            listings.select("publisher_id", F.lit(False), F.lit(False))
        )
        .groupBy("publisher_id")
        .agg(
            F.count_if("counted").alias("packages"),
            F.count_if("flagged").alias("flagged"),
        )
    )
    members = skew_safe_join(publisher_counts, components, ["publisher_id"]).withColumn(
        "group_id", F.coalesce("group_id", "publisher_id")
    )
    group_totals = members.groupBy("group_id").agg(
        F.count("*").alias("group_publishers"),
        F.sum("packages").alias("group_packages"),
        F.sum("flagged").alias("group_flagged_packages"),
    )
    return skew_safe_join(
        members.select("publisher_id", "group_id"), group_totals, ["group_id"], "inner"
    )

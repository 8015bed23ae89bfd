"""Threat hunting queries and ML-based scoring."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedwarden import defaults
from feedwarden.models import anomaly, classifier, features
from feedwarden.sources.feeds import parse_package_records
from feedwarden.sources.snapshots import latest_snapshot
from feedwarden.sources.warehouse import Warehouse
from feedwarden.tables.lake import Lake
from feedwarden.threats import (
    adoption,
    downloads,
    names,
    patched_downloads,
    publishers,
    risk_view,
    vulnerabilities,
)


def typosquat_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find packages whose names are at edit distance 1 or 2 from one of the 500 most downloaded packages."""
    return names.find_typosquat_candidates(Lake(spark, data_dir).best_packages())


def lookalike_name_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-identical package names across the latest registry snapshot."""
    snapshot = latest_snapshot(Lake(spark, data_dir).read("packages_raw"))
    return names.cluster_lookalike_names(parse_package_records(snapshot, ["name"]))


def reused_package_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find packages reusing the exact name of another publisher's package and flag whether the name was abandoned."""
    return names.find_reused_names(Lake(spark, data_dir).read("packages_raw"))


def takeover_signals(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Detect ownership changes and recent description edits for each package."""
    return publishers.takeover_signals(Lake(spark, data_dir).package_history(), as_of)


def publisher_risk_rollup(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Aggregate suspicious package counts and downloads by publisher."""
    return publishers.aggregate_publisher_risk(
        Lake(spark, data_dir, as_of).best_packages()
    )


def publisher_transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of publishers connected directly or transitively by package transfers."""
    pages = Lake(spark, data_dir).read("packages_raw")
    return publishers.find_transfer_groups(
        parse_package_records(pages, ["package_id", "publisher_id", "source_flagged"])
    )


def download_velocity_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 3.0
) -> DataFrame:
    """Compute daily download growth per package, flagging values over ``threshold`` standard deviations from baseline."""
    return downloads.detect_velocity_anomalies(
        Lake(spark, data_dir).read("package_downloads"), threshold=threshold
    )


def package_risk_view(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Overwrite ``package_risk_view`` with each package's pattern flags, takeover signals and latest download z-score."""
    lake = Lake(spark, data_dir, as_of)
    view = risk_view.build_risk_view(
        lake.best_packages(),
        lake.package_history(),
        lake.read("package_downloads"),
        as_of,
    )
    return Warehouse(spark, output_dir).replace("package_risk_view", view)


def unverified_top_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find packages from unverified publishers in the top decile by downloads."""
    return downloads.unverified_top_decile(Lake(spark, data_dir).best_packages())


def vulnerability_timeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``vulnerability_timeline``, tracking each CVE from disclosure to the first release that references it."""
    lake = Lake(spark, data_dir)
    timeline = vulnerabilities.build_vulnerability_timeline(
        lake.cve_details(), lake.releases()
    )
    return Warehouse(spark, output_dir).replace("vulnerability_timeline", timeline)


def unpatched_cve_backlog(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Count known and unpatched CVEs per day, with the age of the unpatched backlog."""
    lake = Lake(spark, data_dir)
    return vulnerabilities.compute_unpatched_backlog(
        vulnerabilities.build_vulnerability_timeline(
            lake.cve_details(), lake.releases()
        ),
        as_of,
    )


def package_cve_exposure(
    spark: SparkSession, data_dir: str, code_host: str = defaults.CODE_HOST
) -> DataFrame:
    """Find packages built from repositories with known or unpatched CVEs."""
    lake = Lake(spark, data_dir)
    return vulnerabilities.compute_package_exposure(
        lake.best_packages(), lake.cve_details(), lake.releases(), code_host
    )


def repo_health_scores(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    code_host: str = defaults.CODE_HOST,
) -> DataFrame:
    """Compute the capped and linear health scores for each repository."""
    lake = Lake(spark, data_dir, as_of)
    repo_pages = lake.read("repository_raw")
    issues = lake.issue_states()
    return vulnerabilities.compute_repository_health(
        repo_pages, issues, lake.packages(), lake.cve_details(), code_host
    )


def patch_adoption_rates(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = defaults.AS_OF,
    code_host: str = defaults.CODE_HOST,
) -> DataFrame:
    """Estimate the share of users on a patched version 7 and 30 days after each fix, and report each CVE's status."""
    lake = Lake(spark, data_dir, as_of)
    pages = lake.read("packages_raw")
    package_downloads = lake.read("package_downloads")
    return adoption.compute_adoption_rates(
        lake.cve_details(), lake.releases(), pages, package_downloads, as_of, code_host
    )


def patched_download_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed share of a repository's downloads that include a fix, 7 and 30 days after its release."""
    lake = Lake(spark, data_dir)
    versions = lake.read("package_versions")
    version_downloads = lake.read("version_downloads")
    return patched_downloads.compute_patched_shares(
        lake.releases(), versions, version_downloads
    )


def malicious_package_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: datetime = defaults.TEST_SPLIT_START,
) -> DataFrame:
    """Train a classifier on review decisions made before ``test_from``, save it and score all current packages."""
    lake = Lake(spark, data_dir)
    package_features = features.registry_features(lake.read("packages_raw"))
    return classifier.train_and_score(
        package_features,
        lake.read("package_reviews"),
        test_from,
        Warehouse(spark, output_dir),
    )


def package_anomaly_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an anomaly detection model, save it and rank all current packages by anomaly score."""
    lake = Lake(spark, data_dir)
    package_features = features.registry_features(lake.read("packages_raw"))
    package_features = features.with_download_features(
        package_features, lake.read("package_downloads")
    )
    return anomaly.fit_and_rank(package_features, Warehouse(spark, output_dir))

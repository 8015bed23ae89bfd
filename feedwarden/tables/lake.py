"""Read access to a folder's tables, whether materialized by a job or derived on demand."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden import defaults
from feedwarden.functions.health import capped_score
from feedwarden.functions.risk import daily_rules
from feedwarden.functions.times import as_utc, as_timestamp_column
from feedwarden.operators import merge
from feedwarden.sources.ledger import get_backlog
from feedwarden.sources.warehouse import Warehouse
from feedwarden.tables import cves, history, packages, repositories, reviews, summary

DAILY_RULES = "daily"
# Lineage metadata for tables built with the refresh job's simplified rules. Reports never read these tables.
REFRESH_ORIGIN = {"rules": "refresh"}

# The bronze sources of each table that reports can reuse, followed by the reusable tables that depend on ``as_of``.
_SOURCE_TABLES = {
    "packages": ["packages_raw"],
    "packages_scd": ["packages_raw"],
    "package_risk_scores": ["packages_raw"],
    "suspicious_packages": ["packages_raw"],
    "cve_details": ["cve_raw"],
    "repo_metrics": ["repository_raw"],
    "issues": ["issues_raw"],
    "releases": ["releases_raw"],
    "contributors": ["contributors_raw"],
    "score_trend": ["packages_raw", "cve_raw", "issues_raw"],
}
_DATE_DEPENDENT_TABLES = (
    "packages",
    "package_risk_scores",
    "suspicious_packages",
    "cve_details",
    "issues",
)


class Lake:
    """Reads a stored silver or gold table if it is up to date, and otherwise derives it from bronze.

    A stored table is up to date if it was built with the daily rules, from the current bronze files, and for ``as_of``
    if specified. This lets the same report run on raw feeds or, with no parsing, on a job's output. If the folder has
    no bronze tables, only the rules and the timestamp can be checked.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None, as_of: datetime | None = None
    ):
        self.warehouse = Warehouse(spark, folder)
        self.as_of = as_of or defaults.AS_OF
        self._any_time = as_of is None

    def read(self, name: str) -> DataFrame:
        """Read a stored table."""
        return self.warehouse.read(name)

    def bronze_tables(self) -> dict[str, DataFrame]:
        """Return the folder's bronze tables, keyed by name."""
        return {name: self.read(name) for name in self.warehouse.bronze_names()}

    def origin(self, name: str) -> dict:
        """Return the lineage metadata for a table built with the daily rules from the folder's current contents."""
        sources = filter(self.warehouse.exists, _SOURCE_TABLES[name])
        return {
            "rules": DAILY_RULES,
            "as_of": (
                as_utc(self.as_of).isoformat()
                if name in _DATE_DEPENDENT_TABLES
                else None
            ),
            "sources": {source: self.warehouse.contents(source) for source in sources},
        }

    def _fits(self, name: str) -> bool:
        if not self.warehouse.exists(name):
            return False
        stored_metadata = self.warehouse.notes(name)
        expected_metadata = self.origin(name)
        if self._any_time:
            del expected_metadata["as_of"]
        if not expected_metadata["sources"]:
            del expected_metadata["sources"]
            stored_metadata = expected_metadata | stored_metadata
        return expected_metadata.items() <= stored_metadata.items()

    def _stored_or(self, name: str, derive: Callable[[], DataFrame]) -> DataFrame:
        return self.read(name) if self._fits(name) else derive()

    def packages(self) -> DataFrame:
        """Return the latest registry snapshot with risk scores."""
        return self._stored_or(
            "packages",
            lambda: packages.packages(
                self.read("packages_raw"), daily_rules(self.as_of)
            ),
        )

    def best_packages(self) -> DataFrame:
        """Return one scored record per non-null id in the latest snapshot. Always derived from bronze."""
        return packages.score_risk(
            packages.get_deduplicated_current_records(self.read("packages_raw")),
            daily_rules(self.as_of),
        )

    def package_history(self) -> DataFrame:
        """Return all package versions. Stored history is extended, not rebuilt, as its pages may have expired."""

        def derive() -> DataFrame:
            name = "packages_scd"
            pages = self.read("packages_raw")
            if not self.warehouse.exists(name):
                return history.package_history(pages)
            return history.continued_history(
                self.read(name),
                get_backlog(self.warehouse, name, pages, self.origin(name)),
            )

        return self._stored_or("packages_scd", derive)

    def cve_details(self) -> DataFrame:
        """Return one row per CVE."""
        return self._stored_or(
            "cve_details", lambda: cves.cve_details(self.read("cve_raw"), self.as_of)
        )

    def repo_counters(self) -> DataFrame:
        """Return repository counters over time. Derived results omit the deltas to avoid a sort."""
        return self._stored_or(
            "repo_metrics",
            lambda: repositories.repo_snapshots(self.read("repository_raw")),
        )

    def issues(self) -> DataFrame:
        """Return the current issues and pull requests."""
        return self._stored_or(
            "issues", lambda: repositories.issues(self.read("issues_raw"), self.as_of)
        )

    def issue_states(self) -> DataFrame:
        """Return the current issues and pull requests, with at least the columns needed for counts."""
        return self._stored_or(
            "issues", lambda: repositories.issue_states(self.read("issues_raw"))
        )

    def releases(self) -> DataFrame:
        """Return the current releases."""
        return self._stored_or(
            "releases", lambda: repositories.releases(self.read("releases_raw"))
        )

    def contributors(self) -> DataFrame:
        """Return the current contributors."""
        return self._stored_or(
            "contributors",
            lambda: repositories.contributors(self.read("contributors_raw")),
        )

    def risk_scores(self) -> DataFrame:
        """Return package risk, age and download rate. Derived results omit ``has_history_changes`` to avoid a join."""
        return self._stored_or(
            "package_risk_scores",
            lambda: packages.risk_scores(self.packages(), self.as_of).drop(
                "has_history_changes"
            ),
        )

    def review_queue(self) -> DataFrame:
        """Return the review queue of suspicious packages."""
        return self._stored_or(
            "suspicious_packages",
            lambda: reviews.review_queue(self.risk_scores(), self.as_of),
        )

    def summarize(self) -> DataFrame:
        """Compute the summary row for ``as_of`` using the capped score."""
        silver_tables = (
            self.repo_counters(),
            self.issue_states(),
            self.packages(),
            self.cve_details(),
        )
        return summary.daily_summary(*silver_tables, self.as_of, capped_score())

    def daily_summaries(self) -> DataFrame:
        """Return the stored summaries, filtered to ``as_of`` if specified, or compute one if there are none."""
        if self.warehouse.exists("daily_security_summary"):
            stored = self.read("daily_security_summary")
            matching = (
                stored
                if self._any_time
                else stored.filter(
                    F.col("computed_at") == as_timestamp_column(self.as_of)
                )
            )
            if not matching.isEmpty():
                return matching
        return self.summarize()

    def past_scores(self) -> DataFrame:
        """Compute the score from bronze for every day with a registry snapshot."""
        return summary.score_trend(
            self.read("packages_raw"), self.read("cve_raw"), self.read("issues_raw")
        )

    def score_trend(self) -> DataFrame:
        """Return the score over time, retaining stored days whose snapshots have expired."""

        def derive() -> DataFrame:
            if not self.warehouse.exists("score_trend"):
                return self.past_scores()
            return merge.upsert(
                self.read("score_trend"), self.past_scores(), ["summary_date"]
            )

        return self._stored_or("score_trend", derive)

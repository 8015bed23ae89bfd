"""Streaming jobs. Each stores its table and checkpoint in one directory and resumes from that checkpoint."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwarden.functions.risk import RULE_INPUTS, daily_rules
from feedwarden.functions.times import utc_hour
from feedwarden.operators import scd2
from feedwarden.operators.joins import union_with_label
from feedwarden.operators.sizing import broadcast_if_small
from feedwarden.session import checkpoint
from feedwarden.sources import feeds
from feedwarden.sources.snapshots import collect_min_timestamp
from feedwarden.sources.warehouse import MissingTableError
from feedwarden.streaming.redelivery import deduplicate_events
from feedwarden.streaming.sink import MergeSink
from feedwarden.tables import cves, history, packages

HIGH_RISK_FLAGS = 3


class StreamJob(ABC):
    """Consumes one ``read_page_stream`` per bronze table in ``tables`` and merges each micro-batch into a sink."""

    tables: Sequence[str]
    bucket_by: Sequence[str] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self.sink = MergeSink(
            spark, f"{self.folder}/table", self._combine, bucket_by=self.bucket_by
        )

    @abstractmethod
    def _changes(self, *pages: DataFrame) -> DataFrame:
        """Return the stream of rows to merge."""

    @abstractmethod
    def _combine(self, df: DataFrame) -> DataFrame:
        """Merge existing and new rows. The result must not depend on how they were batched."""

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sink.merge(batch_df, batch_id)

    def start(self, *pages: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, such as ``"1 minute"``, or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._changes(*pages).writeStream.foreachBatch(self._merge)
        return (
            writer.option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *pages: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*pages).awaitTermination()

    def read(self) -> DataFrame:
        """Read the current state of the job's output table."""
        table = self.sink.read()
        if table is None:
            raise MissingTableError(f"No batch has been stored in {self.folder}")
        return table


class RepoEvents(StreamJob):
    """Appends every repository event exactly once, regardless of late or duplicate delivery."""

    tables = ("repo_events_raw",)
    bucket_by = ("repo_name", "event_id")

    def _changes(self, pages: DataFrame) -> DataFrame:
        events = feeds.parse_event_records(pages).dropna(subset="event_id")
        return events.select(
            "event_id", "repo_name", "event_type", "actor", "created_at"
        )

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sink.merge(
            deduplicate_events(batch_df, batch_id, self.sink, rising="event_id"),
            batch_id,
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        return df


class RepoActivity(StreamJob):
    """Counts distinct events per repository, type and hour.

    Each batch adds to the stored counts, so windows never close and late events count toward their event-time hour.
    """

    tables = ("repo_events_raw",)
    identity = ("event_id", "repo_name", "event_type", "created_at")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counted = MergeSink(
            spark,
            f"{self.folder}/counted",
            lambda events: events,
            bucket_by=self.identity,
        )

    def _changes(self, pages: DataFrame) -> DataFrame:
        return (
            feeds.parse_event_records(pages)
            .dropna(subset=["event_id", "created_at"])
            .select(*self.identity)
        )

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        events = checkpoint(
            deduplicate_events(batch_df, batch_id, self.counted, rising="created_at")
        )
        self.counted.merge(events, batch_id)
        hour = utc_hour(F.col("created_at")).alias("window_start")
        count = F.lit(1).cast("bigint").alias("event_count")
        self.sink.merge(events.select("repo_name", "event_type", hour, count), batch_id)

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("repo_name", "event_type", "window_start").agg(
            F.sum("event_count").alias("event_count")
        )


class CveDetails(StreamJob):
    """Upserts CVEs by ID, keeping the most recently fetched record regardless of arrival order."""

    tables = ("cve_raw",)

    def _changes(self, pages: DataFrame) -> DataFrame:
        records = cves.classify_cves(
            feeds.parse_cve_records(pages).dropna(subset="cve_id")
        )
        return records.select(
            *cves.SHARED_COLUMNS, "is_relevant", *cves.PROVENANCE_COLUMNS
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        return cves.get_latest_records(df)

    def read(self) -> DataFrame:
        columns = [
            "cve_id",
            "description",
            "status",
            "last_modified",
            "cvss_score",
            "severity",
            "is_relevant",
        ]
        return (
            super().read().select(*columns, F.col("fetched_at").alias("_ingested_at"))
        )


class CriticalAlerts(StreamJob):
    """Stores one alert per critical CVE and high-risk package with its first-seen time. Sends no notifications."""

    tables = ("cve_raw", "packages_raw")

    def _changes(self, cve_pages: DataFrame, package_pages: DataFrame) -> DataFrame:
        critical_cves = cves.classify_cves(feeds.parse_cve_records(cve_pages)).filter(
            F.col("severity") == "CRITICAL"
        )
        records = feeds.parse_package_records(
            package_pages, ["package_id", *RULE_INPUTS]
        )
        scored_packages = packages.score_risk(records, daily_rules(F.col("fetched_at")))
        high_risk_packages = scored_packages.filter(
            F.col("risk_score") >= HIGH_RISK_FLAGS
        )
        seen_at = F.col("fetched_at").alias("first_seen_at")
        alerts = {
            "CRITICAL_CVE": critical_cves.select(
                F.col("cve_id").alias("subject_id"), seen_at
            ),
            "HIGH_RISK_PACKAGE": high_risk_packages.select(
                F.col("package_id").alias("subject_id"), seen_at
            ),
        }
        return union_with_label(alerts, "alert_type").dropna(subset="subject_id")

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("alert_type", "subject_id").agg(
            F.min("first_seen_at").alias("first_seen_at")
        )


class PackageHistory(StreamJob):
    """Maintains the SCD Type 2 package history from pages that may arrive out of order.

    A late page can split or invalidate a version, so the job also stores each package's best record per snapshot.
    Each batch reads only the buckets of the affected packages, rolls their history back to the batch's earliest
    fetch time, and replays their records from there.
    """

    tables = ("packages_raw",)
    bucket_by = (history.KEY,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.records = MergeSink(
            spark,
            f"{self.folder}/records",
            packages.best_records,
            bucket_by=self.bucket_by,
        )

    def _changes(self, pages: DataFrame) -> DataFrame:
        return history.extract_tracked_records(pages.select("raw_data", "fetched_at"))

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        self.records.merge(batch_df, batch_id)
        affected_keys = broadcast_if_small(batch_df.select(history.KEY).distinct())
        existing = self.sink.stored_rows(before=batch_id, near=affected_keys)
        if existing is None:
            versions = scd2.build_history(history.sightings(batch_df), history.KEY)
        else:
            existing_versions = self._combine(
                existing.join(affected_keys, history.KEY, "left_semi")
            ).drop("batch_id")
            records = self.records.stored_rows(near=affected_keys).join(
                affected_keys, history.KEY, "left_semi"
            )
            versions = history.replay_since(
                existing_versions,
                records,
                collect_min_timestamp(batch_df, "fetched_at"),
            )
        self.sink.merge(
            versions.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        """Keep each package's rows from its latest batch, since a batch writes the package's full history."""
        batch_rank = F.rank().over(
            Window.partitionBy(history.KEY).orderBy(F.desc("batch_id"))
        )
        return (
            df.withColumn("_recency", batch_rank)
            .filter(F.col("_recency") == 1)
            .drop("_recency")
        )

    def read(self) -> DataFrame:
        return super().read().drop("batch_id")

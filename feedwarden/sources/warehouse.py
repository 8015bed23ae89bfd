"""Versioned Parquet tables under a single root directory."""

import hashlib
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedwarden.operators import merge
from feedwarden.operators.joins import bloom_prefilter
from feedwarden.session import checkpoint, new_scratch_path
from feedwarden.sources.folders import (
    folder_names,
    is_complete,
    path_exists,
    list_relative_paths,
    read_metadata,
    get_path_fingerprint,
    write_folder,
)
from feedwarden.sources.schemas import BRONZE_TABLES, INPUT_TABLES, to_schema_ddl

PARTITION_COLUMN = "ingestion_date"

_PARTITION_PATH_PATTERN = re.compile(rf"/{PARTITION_COLUMN}=(\d{{4}}-\d\d-\d\d)/[^/]*$")
_UUID_PATTERN = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")
_ANY_DAY = "any"
# One task parses each row group, and JSON compresses so well that a default-sized group can hold a full day of data.
_ROW_GROUP_BYTES = 2 << 20


class MissingTableError(LookupError):
    """Raised when the requested table does not exist."""


class Warehouse:
    """Reads external tables from ``<root>/<name>.parquet`` and writes numbered versions under ``<root>/<name>``.

    Replacing a table adds a version directory, and the latest committed version is current. A job can therefore
    read the table it is replacing, and an interrupted write leaves the previous version intact. Assumes a single
    writer per table. ``root`` defaults to a new path in the shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark, "warehouse")).rstrip("/")

    def _supplied(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def versions(self, name: str) -> Iterator[str]:
        """Yield the paths of all table versions, newest first. Each is plain Parquet."""
        table_dir = f"{self.root}/{name}"
        for folder in reversed(folder_names(self.spark, table_dir)):
            if is_complete(self.spark, f"{table_dir}/{folder}"):
                yield f"{table_dir}/{folder}"
        if path_exists(self.spark, self._supplied(name)):
            yield self._supplied(name)

    def exists(self, name: str) -> bool:
        """Return whether the table has an externally supplied or committed version."""
        return any(self.versions(name))

    def location(self, name: str) -> str:
        """Return the path of the table's latest version."""
        path = next(self.versions(name), None)
        if path is None:
            raise MissingTableError(f"No table {name} in {self.root}")
        return path

    def notes(self, name: str) -> dict:
        """Return the latest version's metadata, such as its lineage, or an empty dict if the table is missing."""
        path = next(self.versions(name), None)
        return read_metadata(self.spark, path) if path else {}

    def folders(self, name: str) -> list[str]:
        """Return the table's current Parquet directories. Immutable rows may be stored in earlier versions."""
        path = self.location(name)
        return [
            f"{self.root}/{name}/{folder}"
            for folder in read_metadata(self.spark, path).get("folders", [])
        ] or [path]

    def contents(self, name: str) -> dict[str, str]:
        """Fingerprint each date partition of a bronze table for change detection, without opening any files."""
        path = self.location(name)
        # Files with a UUID in their name are immutable. Other externally supplied files may be overwritten in place.
        fingerprint = (
            get_path_fingerprint(self.spark, path)
            if path == self._supplied(name)
            else ""
        )
        files = defaultdict(list)
        for relative_path in sorted(list_relative_paths(self.spark, path)):
            match = _PARTITION_PATH_PATTERN.search(relative_path)
            file = relative_path.rpartition("/")[2]
            if not file.startswith(("_", ".")):
                files[match[1] if match else _ANY_DAY].append(
                    file if _UUID_PATTERN.search(file) else f"{file} of {fingerprint}"
                )
        return {
            day: hashlib.sha256(repr(day_files).encode()).hexdigest()[:16]
            for day, day_files in files.items()
        }

    def bronze_names(self) -> list[str]:
        """List the existing bronze tables. Raises ``MissingTableError`` if there are none, a likely mistake."""
        names = [name for name in BRONZE_TABLES if self.exists(name)]
        if not names:
            raise MissingTableError(f"No bronze table in {self.root}")
        return names

    def read(self, name: str) -> DataFrame:
        """Read a table, applying the declared schema if it is an input table."""
        reader = (
            self.spark.read.schema(to_schema_ddl(INPUT_TABLES[name]))
            if name in INPUT_TABLES
            else self.spark.read
        )
        return reader.parquet(*self.folders(name))

    def read_or_empty(self, name: str) -> DataFrame:
        """Read an input table, or return an empty DataFrame with its declared schema if it is missing."""
        return (
            self.read(name)
            if self.exists(name)
            else self.spark.createDataFrame([], to_schema_ddl(INPUT_TABLES[name]))
        )

    def read_evolved(self, name: str) -> DataFrame:
        """Read a table using the merged schema of its files. Columns added later are null in older rows."""
        path = self.location(name)
        try:
            schema = self.spark.read.parquet(path, mergeSchema=True).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self.read(name)
        # Partition discovery infers a date type for the partition column, but it is stored as a string.
        fields = [
            (
                StructField(PARTITION_COLUMN, StringType())
                if field.name == PARTITION_COLUMN
                else field
            )
            for field in schema
        ]
        return self.spark.read.schema(StructType(fields)).parquet(path)

    def add_version(self, name: str, write_fn: Callable[[str], dict | None]) -> str:
        """Create the next version of a table or model and return its path.

        ``write_fn`` writes the contents of the version directory and may return metadata to save with it.
        """
        table_dir = f"{self.root}/{name}"
        version_numbers = [
            int(folder[:6])
            for folder in folder_names(self.spark, table_dir)
            if folder[:6].isdigit()
        ]
        return write_folder(
            self.spark,
            table_dir,
            f"{max(version_numbers, default=0) + 1:06d}",
            write_fn,
        )

    def _write_version(
        self, name: str, writer: DataFrameWriter, metadata: dict | None
    ) -> str:
        def write_parquet(path: str) -> dict | None:
            writer.parquet(path)
            return metadata

        return self.add_version(name, write_parquet)

    def replace(
        self, name: str, df: DataFrame, metadata: dict | None = None
    ) -> DataFrame:
        """Replace the table's rows, schema and metadata, and return the stored table."""
        return self.spark.read.schema(df.schema).parquet(
            self._write_version(name, df.write, metadata)
        )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        metadata: dict | None = None,
    ) -> DataFrame:
        """Upsert rows by ``keys``, creating the table if needed.

        Raises ``DuplicateKeyError`` without modifying the table if the incoming rows contain duplicate keys.
        """
        df = checkpoint(df)
        merge.require_unique(df, keys)
        return self.replace(
            name,
            merge.upsert(self.read(name), df, keys) if self.exists(name) else df,
            metadata,
        )

    def copy_pages(
        self,
        name: str,
        source: "Warehouse",
        predicate: Column | None = None,
        metadata: dict | None = None,
    ) -> None:
        """Replace a bronze table with the source's pages that match ``predicate``, partitioned by date.

        A source that is already partitioned by date is copied without a shuffle.
        """
        pages = source.read_evolved(name)
        if predicate is not None:
            pages = pages.filter(predicate)
        if not any(
            folder.startswith(f"{PARTITION_COLUMN}=")
            for folder in folder_names(self.spark, source.location(name))
        ):
            pages = _rebalance_by_day(pages)
        self._write_version(name, _partitioned_writer(pages), metadata)

    def append_pages(self, name: str, pages: DataFrame, all_new: bool = False) -> None:
        """Append the pages that are not yet stored to a bronze table partitioned by date.

        Existing files are never rewritten. The comparison preserves duplicate counts and covers only the input's
        date and timestamp range, so reruns are idempotent and complete any interrupted append. An external table
        is copied first. Set ``all_new`` to skip the comparison when all pages are known to be new.
        """
        if not self.exists(name):
            self.add_version(
                name, _partitioned_writer(_rebalance_by_day(pages)).parquet
            )
            return
        if self.location(name) == self._supplied(name):
            self.copy_pages(name, self)
        path = self.location(name)
        new_pages = pages if all_new else self._not_stored(checkpoint(pages), path)
        if new_pages is not None:
            _partitioned_writer(_rebalance_by_day(new_pages)).parquet(
                path, mode="append"
            )

    def _not_stored(self, pages: DataFrame, path: str) -> DataFrame | None:
        """Return the multiset difference of ``pages`` and the bronze table at ``path``, or ``None`` for empty input."""
        micros = F.unix_micros("fetched_at")
        min_date, max_date, min_micros, max_micros = pages.agg(
            F.min(PARTITION_COLUMN),
            F.max(PARTITION_COLUMN),
            F.min(micros),
            F.max(micros),
        ).first()
        if min_micros is None:
            return None
        existing = (
            self.spark.read.schema(pages.schema)
            .parquet(path)
            .filter(F.col(PARTITION_COLUMN).between(min_date, max_date))
            .filter(
                F.col("fetched_at").between(
                    F.timestamp_micros(F.lit(min_micros)),
                    F.timestamp_micros(F.lit(max_micros)),
                )
            )
        )
        return (
            pages
            if existing.isEmpty()
            else pages.exceptAll(
                bloom_prefilter(existing.select(*pages.columns), pages, pages.columns)
            )
        )


def filter_changed_partitions(
    pages: DataFrame, current: Mapping[str, str], previous: Mapping[str, str]
) -> DataFrame:
    """Prune the partitions whose fingerprints are unchanged between two ``Warehouse.contents`` results."""
    changed_days = [
        day for day, fingerprint in current.items() if previous.get(day) != fingerprint
    ]
    return (
        pages
        if _ANY_DAY in changed_days
        else pages.filter(F.col(PARTITION_COLUMN).isin(changed_days))
    )


def _partitioned_writer(pages: DataFrame) -> DataFrameWriter:
    return pages.write.partitionBy(PARTITION_COLUMN).option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )


def _rebalance_by_day(pages: DataFrame) -> DataFrame:
    """Rebalance by date, splitting large partitions, to avoid writing one small file per task per date."""
    return pages.hint("rebalance", PARTITION_COLUMN)

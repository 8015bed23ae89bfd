"""A keyed merge-on-read Parquet sink for micro-batches."""

import re
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.sources.folders import folder_names, is_complete, write_folder

# Part of the on-disk layout, so it cannot change while a table is in use.
NUM_BUCKETS = 16

_PART_NAME_PATTERN = re.compile(r"(?P<last>\d+)-from-(?P<first>\d+)-\w+")
_BATCHES_PER_DIRECTORY = 1000


class MergeSink:
    """Merges each batch into a table using ``combine``, which reduces any mix of old and new rows to final rows.

    Rewriting the table for every batch would make batch cost proportional to table size. Instead, each batch writes
    only its own rows, as a part that ``read`` merges. Every ``fan_in`` parts are compacted into one, every ``fan_in``
    of those are compacted again, and so on, which keeps read and write amplification logarithmic. A batch that
    Spark replays after a failure writes its part again, but only one part per batch is ever read.

    Parts are grouped into directories of 1,000 batches, and directories superseded by compaction are never listed.
    With ``bucket_by``, each part is hash-partitioned on those columns, so a batch can read only its own buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        combine: Callable[[DataFrame], DataFrame],
        fan_in: int = 16,
        bucket_by: Sequence[str] = (),
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.spark = spark
        self.folder = folder
        self.combine = combine
        self.fan_in = fan_in
        self.bucket_by = bucket_by

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by), NUM_BUCKETS).alias("bucket")

    def _parts(self, since: int, before: int) -> dict[int, str]:
        """Return the part paths that cover each batch in ``[since, before)`` exactly once, keyed by first batch ID."""
        parts = {}
        for group_dir in filter(
            str.isdigit, reversed(folder_names(self.spark, self.folder))
        ):
            if (
                not since // _BATCHES_PER_DIRECTORY
                <= int(group_dir)
                <= (min(parts, default=before) - 1) // _BATCHES_PER_DIRECTORY
            ):
                continue
            part_names = reversed(
                folder_names(self.spark, f"{self.folder}/{group_dir}")
            )
            for match in filter(None, map(_PART_NAME_PATTERN.fullmatch, part_names)):
                path = f"{self.folder}/{group_dir}/{match.group()}"
                if since <= int(match["last"]) < min(
                    parts, default=before
                ) and is_complete(self.spark, path):
                    parts[int(match["first"])] = path
        return parts

    def _read(self, paths: Sequence[str]) -> DataFrame | None:
        return (
            self.spark.read.parquet(*paths, recursiveFileLookup=True) if paths else None
        )

    def stored_rows(
        self, before: int = sys.maxsize, near: DataFrame | None = None
    ) -> DataFrame | None:
        """Read unmerged rows from batches earlier than ``before`` (all by default); ``None`` if there are no files.

        If ``near`` is given, only the buckets that its rows hash to are read.
        """
        paths = list(self._parts(0, before).values())
        if paths and near is not None:
            buckets = {
                f"bucket={row.bucket}"
                for row in near.select(self._bucket()).distinct().collect()
            }
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in folder_names(self.spark, path)
                if name in buckets
            ]
        return self._read(paths)

    def read(self) -> DataFrame | None:
        """Return the merged table as of the latest batch, or ``None`` if no batch has been written."""
        df = self.stored_rows()
        return None if df is None else self.combine(df)

    def _write(self, df: DataFrame, path: str) -> None:
        if not self.bucket_by:
            df.write.parquet(path)
            return
        df.select("*", self._bucket()).hint("rebalance", "bucket").write.partitionBy(
            "bucket"
        ).parquet(path)
        if not any(
            name.startswith("bucket=") for name in folder_names(self.spark, path)
        ):
            # An empty partitioned write produces no data files, so write an empty one for schema inference.
            df.limit(0).write.parquet(f"{path}/bucket=0")

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch, compacting earlier parts when due. Compatible with ``foreachBatch``."""
        compaction_span = 1
        while (batch_id + 1) % (compaction_span * self.fan_in) == 0:
            compaction_span *= self.fan_in
        parts_to_compact = (
            self._parts(batch_id + 1 - compaction_span, batch_id)
            if compaction_span > 1
            else {}
        )
        if parts_to_compact:
            df = self._read(list(parts_to_compact.values())).unionByName(df)
        group_path = f"{self.folder}/{batch_id // _BATCHES_PER_DIRECTORY:07d}"
        prefix = f"{batch_id:010d}-from-{min(parts_to_compact, default=batch_id)}"
        write_folder(
            self.spark,
            group_path,
            prefix,
            lambda path: self._write(self.combine(df), path),
        )

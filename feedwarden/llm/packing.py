"""Pack document pieces into as few training sequences as possible.

Only the piece count per length is collected to the driver. The packing plan built from those counts has a numbered
slot for every piece of each length, and pieces are joined to their slots by length and rank within that length.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwarden.llm.frames import settle
from feedwarden.llm.packing_plan import GROUPS, Pattern, plan_packing

_SLOT_COLUMNS = (
    "planned_length",
    "first_rank",
    "places",
    "first_sequence",
    "first_offset",
    "per_sequence",
)
_ROWS_PER_SALT = 128


def _build_slot_ranges(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """Convert the plan to a lookup table of rank ranges. Its size is bounded by the capacity, not the piece count."""
    rows = []
    next_ranks = Counter()
    first_sequence = 0
    for contents, n_sequences in patterns:
        offset = 0
        for length, per_sequence in contents:
            slot_range = (
                length,
                next_ranks[length],
                per_sequence * n_sequences,
                first_sequence,
                offset,
                per_sequence,
            )
            rows.append(dict(zip(_SLOT_COLUMNS, slot_range)))
            next_ranks[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64())))
    )


def _rank_within_length(pieces: DataFrame, max_pieces_per_length: int) -> DataFrame:
    """Add a 0-based ``rank`` within each length. Lengths are salted to spread skewed keys across all tasks."""
    n_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = min(max_pieces_per_length // _ROWS_PER_SALT + 1, 4 * n_partitions)
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("row.doc_id"), n_salts))
    preceding = (
        Window.partitionBy("length")
        .orderBy("salt")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    salt_counts = salted.groupBy("length", "salt").count()
    offsets = salt_counts.select(
        "length",
        "salt",
        F.coalesce(F.sum("count").over(preceding), F.lit(0)).alias("before"),
    )
    rank_in_salt = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("row.doc_id", "serial")
    )
    return salted.join(offsets, ["length", "salt"]).withColumn(
        "rank", F.col("before") + rank_in_salt - 1
    )


def pack_pieces(pieces: DataFrame, capacity: int, groups: int = GROUPS) -> DataFrame:
    """Assign every row, by its ``length``, to a sequence of at most ``capacity`` tokens; see ``plan_packing``.

    Returns all rows and columns plus ``sequence_id`` and ``offset``, overwriting existing columns with those names.
    Offsets start at 0 and leave no gaps. Sequence ids are unique but not consecutive. Duplicate rows and rows with a
    null ``doc_id`` each get their own slot, pieces of equal length are assigned by a hash of the id, and empty input
    produces no sequences. Pieces that fill a whole sequence are not shuffled.

    Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    # Keep the length outside the row struct so that counting lengths does not read the token ids.
    rows = pieces.select(F.struct("*").alias("row"), F.col("length").cast("long"))
    rows = settle(rows.withColumn("serial", F.monotonically_increasing_id()), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(rows.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    counts.pop(capacity, None)
    patterns = plan_packing(counts, capacity, groups)

    slot = F.col("rank") - F.col("first_rank")
    join_condition = (
        (F.col("length") == F.col("planned_length"))
        & (slot >= 0)
        & (slot < F.col("places"))
    )
    short_pieces = (
        _rank_within_length(
            rows.filter(F.col("length") < capacity), max(counts.values(), default=0)
        )
        .join(
            F.broadcast(_build_slot_ranges(pieces.sparkSession, patterns)),
            join_condition,
        )
        .select(
            "row",
            (
                F.col("first_sequence")
                + F.call_function("div", slot, F.col("per_sequence"))
            ).alias("sequence_id"),
            (
                F.col("first_offset") + slot % F.col("per_sequence") * F.col("length")
            ).alias("offset"),
        )
    )
    n_planned_sequences = sum(pattern.sequences for pattern in patterns)
    full_pieces = rows.filter(F.col("length") == capacity).select(
        "row", F.col("serial") + n_planned_sequences, F.lit(0)
    )
    packed_row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        short_pieces.union(full_pieces).select(packed_row.alias("row")).select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with ``ids`` concatenated in offset order, ``doc_ids`` and ``lengths``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )

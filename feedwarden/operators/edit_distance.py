"""Exact edit distance joins that compare only strings sharing a blocking key.

An edit inserts, deletes or substitutes one code point.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.operators.joins import skew_safe_join
from feedwarden.session import checkpoint


def _segment_join_key(
    text: Column, length: Column, segment_idx: Column, num_segments: int, shift: Column
) -> Column:
    """Build the join key for segment ``segment_idx`` of a string of ``length``, read from ``text`` at a ``shift``."""
    start = F.floor(length * segment_idx / num_segments).cast("int")
    end = F.floor(length * (segment_idx + 1) / num_segments).cast("int")
    segment = F.substring(text, start + shift + 1, end - start)
    return F.xxhash64(length, segment_idx, segment)


def _probes(max_distance: int) -> Column:
    """Enumerate the (length difference, segment index, shift) combinations at which a target segment can match.

    In any match, some segment i is unchanged with at most i edits before it and ``max_distance`` - i after it
    (Li et al., "Pass-Join", 2011), and only those edits can shift it.
    """
    offsets = range(-max_distance, max_distance + 1)
    probes = [
        f"named_struct('_longer_by', {length_diff}, '_number', {segment_idx}, '_shift', {shift})"
        for length_diff in offsets
        for segment_idx in range(max_distance + 1)
        for shift in offsets
        if abs(shift) <= segment_idx
        and abs(length_diff - shift) <= max_distance - segment_idx
    ]
    return F.expr(f"array({', '.join(probes)})")


def edit_distance_join(
    df: DataFrame,
    text_col: str,
    targets: DataFrame,
    target_col: str,
    max_distance: int,
    where: Column | None = None,
) -> DataFrame:
    """Return every distinct (row, target) pair within ``max_distance`` edits, with its ``distance``.

    Each target is split into ``max_distance`` + 1 segments, so any match leaves one segment unchanged. Rows are
    joined on the few substrings where that segment could occur. Pairs that fail ``where`` are dropped before
    their distance is computed. The two sides must not share column names.
    """
    num_segments = max_distance + 1
    text = F.col(text_col)
    target = F.col(target_col)
    segment_idx = F.col("_number")
    target_index = (
        targets.withColumn("_number", F.explode(F.lit(list(range(num_segments)))))
        .withColumn(
            "_segment",
            _segment_join_key(
                target, F.length(target), segment_idx, num_segments, F.lit(0)
            ),
        )
        .drop("_number")
    )
    probes = df.select("*", F.inline(_probes(max_distance))).withColumn(
        "_segment",
        _segment_join_key(
            text,
            F.length(text) - F.col("_longer_by"),
            segment_idx,
            num_segments,
            F.col("_shift"),
        ),
    )
    candidates = probes.join(target_index, "_segment").select(
        *df.columns, *targets.columns
    )
    if where is not None:
        candidates = candidates.filter(where)
    distance = F.levenshtein(text, target, max_distance)
    return candidates.filter(distance >= 0).distinct().withColumn("distance", distance)


def _deletion_variant() -> Column:
    """Return ``text`` with the character at position ``gap`` deleted, or unchanged if ``gap`` is 0."""
    text, position = F.col("text"), F.col("gap")
    return F.when(position == 0, text).otherwise(
        F.overlay(text, F.lit(""), position, 1)
    )


def _candidate_deletions(texts: DataFrame) -> DataFrame:
    """Return the (``text``, ``gap``) pairs whose deletion variant may be shared with another string.

    Two strings one edit apart are equal outside one block of the shorter string. Few blocks have such a match, so
    blocks are prefiltered by a hash of the surrounding prefix and suffix. With a block width of about sqrt(n), a
    string of n characters is hashed about 2 sqrt(n) times instead of n. A hash collision only adds a candidate.
    """
    text = F.col("text")
    base_len = F.col("base")
    width = F.col("width")
    offset = F.col("before")
    hashed = texts.withColumn("text_hash", F.xxhash64(text))
    blocks = (
        hashed.withColumn(
            "base",
            F.explode(
                F.sequence(F.greatest(F.length(text) - 1, F.lit(0)), F.length(text))
            ),
        )
        .withColumn("width", F.floor(F.sqrt(base_len)).cast("int") + 1)
        .withColumn("before", F.explode(F.sequence(F.lit(0), base_len, width)))
        .withColumn(
            "outside",
            F.xxhash64(
                base_len,
                offset,
                F.left(text, offset),
                F.right(text, base_len - offset - width),
            ),
        )
        .select(
            "text_hash",
            "before",
            "width",
            "outside",
            (F.length(text) == base_len).alias("is_shorter"),
        )
    )
    is_shared = (F.count("*") > 1) & F.bool_or("is_shorter")
    shared_hashes = (
        blocks.groupBy("outside").agg(is_shared.alias("is_shared")).filter("is_shared")
    )
    # Hint sort-merge joins: Spark's size estimates ignore the explodes, so it might broadcast far more than it expects.
    matched = skew_safe_join(
        blocks, shared_hashes.hint("merge"), ["outside"], "left_semi"
    )
    positions = F.array_prepend(F.sequence(offset + 1, offset + width), 0)
    candidates = hashed.join(matched.hint("merge"), "text_hash").select(
        text, F.explode(positions).alias("gap")
    )
    return candidates.filter(F.col("gap") <= F.length(text))


def one_edit_links(texts: DataFrame, text_col: str) -> DataFrame:
    """Return (``text``, ``other``) edges with the same connected components as all pairs of strings one edit apart.

    Each string is indexed by itself and by its single-character deletion variants. Strings that share a variant
    and deletion position are all one edit apart, so each is linked to one representative instead of to all the
    others. The representative is chosen by an aggregation, which scales to any group size.
    """
    text, keys = F.col("text"), ["remainder", "gap"]
    variants = checkpoint(
        _candidate_deletions(texts.select(F.col(text_col).alias("text"))).withColumn(
            "remainder", _deletion_variant()
        )
    )
    # After the aggregation, each variant's window partition has at most one row per position.
    shorter_text = F.max(F.when(F.col("gap") == 0, F.col("other"))).over(
        Window.partitionBy("remainder")
    )
    representatives = (
        variants.groupBy(*keys)
        .agg(F.min(text).alias("other"))
        .withColumn("other", F.coalesce(shorter_text, "other"))
    )
    return skew_safe_join(
        variants,
        representatives.hint("merge"),
        keys,
        "inner",
        where=text != F.col("other"),
    ).select(text, "other")

"""Detect credentials in text using known regex patterns and token randomness tests. Uses DataFrame functions only."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.llm.frames import settle
from feedwarden.llm.randomness import (
    length_band,
    rejection_cutoffs,
    surprisal,
    with_randomness,
)


class SecretPattern(NamedTuple):
    """A regex for one ``kind`` of secret. The value in ``group`` must end the match and be at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


KNOWN_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"


def _extract_matches(texts: DataFrame, patterns: Sequence[SecretPattern]) -> DataFrame:
    """Return one row per match, or one row with null match fields for a text with no matches.

    Spark does not return match offsets, so each row carries ``advance``: the number of characters from the end of the
    pattern's previous match to the end of this one. Its cumulative sum is the end offset.
    """

    def build_match_array(index: int, spec: SecretPattern) -> Column:
        matches = F.col(f"found_{index}")
        gaps = F.slice(F.split("text", spec.pattern), 1, F.size(matches))

        def build_match_struct(gap: Column, match: Column) -> Column:
            value = (
                F.regexp_extract(match, spec.pattern, spec.group)
                if spec.group
                else match
            )
            sizes = (F.length(gap) + F.length(match)).alias("advance"), F.length(
                match
            ).alias("matched")
            return F.struct(F.lit(index).alias("shape"), *sizes, value.alias("value"))

        return F.when(
            F.size(matches) > 0, F.zip_with(gaps, matches, build_match_struct)
        ).otherwise(F.array())

    for index, spec in enumerate(patterns):
        texts = texts.withColumn(
            f"found_{index}", F.regexp_extract_all("text", F.lit(spec.pattern), 0)
        )
    all_matches = F.concat(
        *(build_match_array(index, spec) for index, spec in enumerate(patterns))
    )
    exploded = texts.select(
        "row", "doc_id", F.posexplode_outer(all_matches).alias("turn", "match")
    )
    return exploded.select("row", "doc_id", "turn", "match.*")


def _parts(matches: DataFrame, is_token: Column, min_length: int) -> DataFrame:
    """Explode each match into its full value (``cut`` 0) and, for tokens that mix alphabets, its subtokens.

    Mixed tokens are split on ``+/`` and, separately, on ``-_``, keeping parts of at least ``min_length`` characters.
    For a given match and ``cut``, the cumulative sum of ``step`` is the part's end offset within the match.
    """

    def build_part_struct(split_id: int, step: Column, value: Column) -> Column:
        return F.struct(
            F.lit(split_id).alias("cut"), step.alias("step"), value.alias("value")
        )

    def extract_subtokens(split_id: int, symbols: str) -> Column:
        pattern = f"[A-Za-z0-9{symbols}]{{{min_length},}}"
        subtokens = F.regexp_extract_all("value", F.lit(pattern), 0)
        gaps = F.slice(F.split("value", pattern), 1, F.size(subtokens))
        return F.zip_with(
            gaps,
            subtokens,
            lambda gap, value: build_part_struct(
                split_id, F.length(gap) + F.length(value), value
            ),
        )

    unsplit = F.array(build_part_struct(0, F.col("matched"), F.col("value")))
    is_mixed = is_token & F.col("value").rlike("[+/]") & F.col("value").rlike("[_-]")
    parts = F.when(
        is_mixed,
        F.concat(unsplit, extract_subtokens(1, "_-"), extract_subtokens(2, "+/")),
    ).otherwise(unsplit)
    exploded = matches.select("*", F.posexplode(parts).alias("part_turn", "part")).drop(
        "value"
    )
    return exploded.select("*", "part.*").drop("part")


def find_secrets(
    documents: DataFrame,
    patterns: Sequence[SecretPattern] = KNOWN_SECRET_PATTERNS,
    min_token_length: int = 20,
    false_discovery_rate: float = 0.01,
) -> DataFrame:
    """Scan each full ``text`` and return ``doc_id`` and ``spans``, the ``kind``, ``start`` and ``end`` of each secret.

    Offsets are in code points and end-exclusive. Spans are sorted by start, then by pattern order. Matches of one
    pattern are leftmost and non-overlapping, but different kinds may overlap. The last kind, ``random``, covers tokens
    of at least ``min_token_length`` letters, digits and ``+/_-`` for which the tests do not reject randomness; these
    spans include the ``encoding``. The tests' ``false_discovery_rate`` is controlled over the distinct tokens of all
    documents (see ``rejection_cutoffs``). A span covers the full match, including the name in an assignment; to
    redact only the value, start at ``value_start``.

    No encoding uses characters from both ``+/`` and ``-_``. A token that mixes them is split on each pair separately,
    and every part that is long enough is tested. Random parts may overlap, but any contained in another is dropped.

    Null or empty texts have no spans. Duplicate rows and rows with null ids are preserved, and other columns are
    ignored. Texts and secrets are never shuffled or persisted; only lengths, hashes and p-values are.
    """
    min_token_length = max(min_token_length, 2)
    patterns = [
        *patterns,
        SecretPattern(RANDOM_KIND, f"[A-Za-z0-9+/_-]{{{min_token_length},}}"),
    ]
    is_token = F.col("shape") == len(patterns) - 1
    texts = documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text"
    )
    parts = _parts(_extract_matches(texts, patterns), is_token, min_token_length)
    scored = with_randomness(
        parts.withColumn("token", F.when(is_token, F.col("value")))
    )
    matches = settle(
        scored.select(
            *("row", "doc_id", "turn", "shape", "advance", "matched"),
            *("cut", "part_turn", "step", "encoding", "p_value"),
            F.length("value").alias("length"),
            F.xxhash64("token").alias("token_hash"),
        ),
        "matches",
    )
    distinct_tokens = (
        matches.dropna(subset="p_value")
        .select("token_hash", "length", "p_value")
        .distinct()
    )
    cutoffs = F.broadcast(rejection_cutoffs(distinct_tokens, false_discovery_rate))

    is_non_random = F.coalesce(surprisal("p_value") >= F.col("cutoff"), F.lit(False))
    meets_min_length = F.col("length") >= F.get(
        F.lit([spec.min_length for spec in patterns]), "shape"
    )
    is_secret = F.when(
        is_token, F.col("p_value").isNotNull() & ~is_non_random
    ).otherwise(meets_min_length)
    pattern_window = Window.partitionBy("row", "shape")
    match_end = F.sum(F.when(F.col("cut") == 0, F.col("advance"))).over(
        pattern_window.orderBy("turn")
    )
    part_end_offset = F.sum("step").over(
        Window.partitionBy("row", "turn", "cut").orderBy("part_turn")
    )
    value_start = F.col("end") - F.col("length")
    start = F.when(is_token, value_start).otherwise(F.col("end") - F.col("matched"))
    preceding_window = pattern_window.orderBy(start, F.desc("end")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_contained = F.coalesce(
        F.max(F.when(is_secret, F.col("end"))).over(preceding_window) >= F.col("end"),
        F.lit(False),
    )
    span = F.struct(
        start.alias("start"),
        "shape",
        "end",
        value_start.alias("value_start"),
        "encoding",
    )
    kinds = F.lit([spec.kind for spec in patterns])

    def label_span(raw_span: Column) -> Column:
        fields = (
            raw_span[name].alias(name)
            for name in ("start", "end", "value_start", "encoding")
        )
        return F.struct(kinds[raw_span["shape"]].alias("kind"), *fields)

    return (
        matches.repartition("row")
        .withColumn("end", match_end - F.col("matched") + part_end_offset)
        .join(cutoffs, length_band("length") == F.col("band"), "left")
        .withColumn("span", F.when(is_secret & ~is_contained, span))
        .groupBy("row", "doc_id")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
        .select("doc_id", F.transform("spans", label_span).alias("spans"))
    )

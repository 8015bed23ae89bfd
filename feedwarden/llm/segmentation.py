"""Segment concatenated names, such as ``freebets``, into their most likely words using a unigram model.

The vocabulary stays distributed, so it can be any size. The substrings of each distinct name are joined to it, and
the Viterbi algorithm then runs as a column expression over each name's small lattice.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.operators.joins import skew_safe_join

# DNS labels are limited to 63 characters. Longer letter sequences are segmented in chunks of that length.
NAME_PATTERN = "[a-z]{1,63}"
_MAX_WORD_LENGTH = 24
# Low enough that a three-letter word is not split off an unknown word, such as "ads" from "threads".
_KNOWN_WORD_SHARE = 1e-5


def count_words(texts: DataFrame, text: Column | str = "text") -> DataFrame:
    """Return the ``count`` of each lowercased ``word`` of ASCII letters, excluding parts of addresses and paths."""
    words = F.regexp_extract_all(
        text, F.lit(r"(?<!\S)[A-Za-z]++(?=[.,;:!?]*+(?!\S))"), 0
    )
    return (
        texts.select(F.explode(words).alias("word"))
        .groupBy(F.lower("word").alias("word"))
        .count()
    )


def _viterbi_segment(edges: Column) -> Column:
    """Run the Viterbi algorithm. State element ``i`` is the lowest-cost segmentation of the first ``i`` letters."""

    def append_best_path(paths: Column, end: Column) -> Column:
        def extend_path(edge: Column) -> Column:
            prefix = paths[end - F.length(edge["word"])]
            cost = prefix["cost"] + edge["cost"]
            words = F.array_append(prefix["words"], edge["word"])
            return F.struct(cost.alias("cost"), words.alias("words"))

        return F.array_append(
            paths,
            F.array_min(
                F.transform(
                    F.filter(edges, lambda edge: edge["end"] == end), extend_path
                )
            ),
        )

    initial = F.array(F.struct(F.lit(0.0), F.array())).cast(
        "array<struct<cost: double, words: array<string>>>"
    )
    return F.element_at(
        F.aggregate(
            F.sequence(F.lit(1), F.array_max(edges["end"])), initial, append_best_path
        ),
        -1,
    )["words"]


def segment_names(
    names: DataFrame, vocabulary: DataFrame, known_words: Sequence[str] = ()
) -> DataFrame:
    """Return the most likely ``words`` for each distinct ``name``, breaking ties by sort order.

    Names are expected to match ``NAME_PATTERN``. ``vocabulary`` has one row per ``word`` with its ``count``, and
    ``known_words`` get a minimum frequency of 1 in 100,000. An out-of-vocabulary string costs more than any vocabulary
    word and its cost grows with length, so it is not split unless it contains a recognized word.
    """
    total_count = max(
        vocabulary.agg(F.sum("count")).first()[0] or 0, 1 / _KNOWN_WORD_SHARE
    )
    substrings = (
        names.select("name")
        .distinct()
        .withColumn("end", F.explode(F.sequence(F.lit(1), F.length("name"))))
        .withColumn(
            "letters",
            F.explode(F.sequence(F.lit(1), F.least("end", F.lit(_MAX_WORD_LENGTH)))),
        )
        .withColumn(
            "word",
            F.substring("name", F.col("end") - F.col("letters") + 1, F.col("letters")),
        )
    )
    probability = F.greatest(
        F.col("count") / total_count,
        F.when(F.col("word").isin(list(known_words)), _KNOWN_WORD_SHARE),
    )
    cost = F.coalesce(
        -F.log(probability), math.log(total_count) + math.log(26) * F.col("letters")
    )
    return (
        skew_safe_join(substrings, vocabulary.select("word", "count"), ["word"])
        .groupBy("name")
        .agg(F.collect_list(F.struct("end", "word", cost.alias("cost"))).alias("edges"))
        .select("name", _viterbi_segment(F.col("edges")).alias("words"))
    )

"""URL filtering with explicit allow/block rules, falling back to a naive Bayes classifier over URL tokens."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.llm.frames import lower_ascii, settle
from feedwarden.llm.segmentation import NAME_PATTERN, segment_names
from feedwarden.llm.web import host_of, path_of
from feedwarden.operators.joins import skew_safe_join

ALLOW, BLOCK = "allow", "block"

# Seed words that identify a host as belonging to a blocked category.
_CATEGORY_WORDS = {
    "advertising": "adclick adnetwork ads adserver adtech adverts adware clickbait popunder popups",
    "gambling": "baccarat bets betting blackjack bookie bookmaker casino casinos gamble gambling jackpot lottery lotto "
    "poker roulette slots sportsbook wagering",
    "pharmacy spam": "kamagra levitra oxycodone phentermine pills sildenafil steroids tadalafil tramadol viagra xanax",
    "pornography": "adult bdsm camgirls erotic erotica escort escorts fetish hentai nsfw nudes porn porno sexcam xxx",
    "piracy": "camrip crackz dvdrip keygen nulled pirated serialz torrent torrents warez",
    "spam and fraud": "backlinks carding counterfeit linkfarm malware payday phishing ponzi scams spam spyware",
}
BLOCKED_WORDS = tuple(
    word for words in _CATEGORY_WORDS.values() for word in words.split()
)

# Weight for interpolating each class's word probabilities with the pooled distribution of both classes. Add-one
# (Laplace) smoothing would make any rare word look like evidence for the minority class.
_SMOOTHING_WEIGHT = 0.01


class Rule(NamedTuple):
    """A rule that applies ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``; ties go to the first."""
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _with_host_words(vocabulary: DataFrame, urls: DataFrame) -> DataFrame:
    """Extend the vocabulary with the hyphen-delimited words found in hostnames."""
    host_words = F.regexp_extract_all(
        "host", F.lit("(?<=-)[a-z]++|(?<![a-z])[a-z]++(?=-)"), 0
    )
    host_word_counts = urls.select(
        F.explode(host_words).alias("word"), F.lit(1).alias("count")
    )
    return (
        vocabulary.select("word", "count")
        .union(host_word_counts)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _segment_urls(
    urls: DataFrame, vocabulary: DataFrame, known_words: Sequence[str]
) -> DataFrame:
    """Return ``host``, ``host_words`` (excluding the TLD) and ``path_words`` for each ``address`` with letters."""
    host = F.regexp_replace("host", r"\.[^.]*+\z", "")
    path = lower_ascii(F.col("path"))
    host_tokens, path_tokens = (
        F.regexp_extract_all(part, F.lit(NAME_PATTERN), 0) for part in (host, path)
    )
    tokens = urls.select(
        "address",
        "host",
        F.size(host_tokens).alias("host_names"),
        F.concat(host_tokens, path_tokens).alias("names"),
    ).select(
        "address", "host", "host_names", F.posexplode("names").alias("turn", "name")
    )
    segmented = skew_safe_join(
        tokens, segment_names(tokens, vocabulary, known_words), ["name"]
    )

    def collect_ordered_words(condition: Column) -> Column:
        return F.flatten(
            F.sort_array(F.collect_list(F.when(condition, F.struct("turn", "words"))))[
                "words"
            ]
        )

    is_host_token = F.col("turn") < F.col("host_names")
    return segmented.groupBy("address", "host").agg(
        collect_ordered_words(is_host_token).alias("host_words"),
        collect_ordered_words(~is_host_token).alias("path_words"),
    )


def block_log_odds(examples: DataFrame) -> DataFrame:
    """Fit multinomial naive Bayes on ``words`` and ``blocked``, and return the ``log_odds`` for each ``address``.

    Examples with a null ``blocked`` label are scored but excluded from training. Words seen only in allowed examples
    from a single ``site`` are ignored to avoid leaking its own label. The class prior counts each ``host`` once.
    """
    by_class = examples.dropna(subset="blocked").groupBy("blocked")
    host_counts = dict(by_class.agg(F.count_distinct("host")).collect())
    word_totals = dict(by_class.agg(F.sum(F.size("words"))).collect())
    occurrences = examples.select(
        "address", "site", "blocked", F.explode("words").alias("word")
    )

    def likelihood(blocked: bool) -> Column:
        class_prob = F.count_if(F.col("blocked") == blocked) / word_totals.get(
            blocked, 1
        )
        return (1 - _SMOOTHING_WEIGHT) * class_prob + _SMOOTHING_WEIGHT * F.count(
            "*"
        ) / max(sum(word_totals.values()), 1)

    is_informative = F.bool_or("blocked") | (F.min("site") != F.max("site"))
    weight = F.when(is_informative, F.log(likelihood(True) / likelihood(False)))
    weights = (
        occurrences.dropna(subset="blocked").groupBy("word").agg(weight.alias("weight"))
    )
    prior = math.log((host_counts.get(True, 0) + 1) / (host_counts.get(False, 0) + 1))
    log_odds = prior + F.coalesce(F.sum("weight"), F.lit(0.0))
    return (
        skew_safe_join(occurrences, weights, ["word"])
        .groupBy("address")
        .agg(log_odds.alias("log_odds"))
    )


def _label_examples(url_words: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    """Label URLs from the blocked seed words alone, using two-step positive-unlabelled (PU) learning.

    An initial model is fitted on the seed matches versus all other URLs. Of those other URLs, only the ones it
    classifies as negative are labelled as allowed; the rest keep a null label.
    """
    seeded = url_words.select(
        *("address", "host"),
        F.xxhash64("host_words").alias("site"),
        F.concat("host_words", "path_words").alias("words"),
        F.exists("host_words", lambda word: word.isin(list(blocked_words))).alias(
            "blocked"
        ),
    )
    label = F.when(F.col("blocked") | (F.col("log_odds") <= 0), F.col("blocked"))
    return (
        seeded.join(block_log_odds(seeded), "address")
        .withColumn("blocked", label)
        .drop("log_odds")
    )


def filter_urls(
    pages: DataFrame,
    vocabulary: DataFrame,
    rules: Sequence[Rule] = (),
    blocked_words: Sequence[str] = BLOCKED_WORDS,
) -> DataFrame:
    """Classify each row's ``url`` as allowed or blocked. A matching rule takes precedence over the classifier.

    Hosts and paths are segmented with ``vocabulary`` (see ``segmentation.count_words``). The classifier needs no
    labels: it trains on all distinct host/path pairs, treating hosts that contain one of ``blocked_words`` as blocked,
    so it also learns co-occurring words. The remaining URLs are unlabelled and become allowed examples only if they
    do not resemble the blocked ones. A malicious host that shares no word with blocked examples cannot be detected.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path of the longest match, or null), ``verdict``,
    ``block_probability``, ``host_words`` and ``path_words``. A URL that is null or lacks ``://`` has an empty host and
    path. A URL without letters has no words and a null probability, and is allowed by default, as is an exact tie.
    Duplicate rows and rows with null IDs are preserved, URLs are never truncated, and other columns are ignored.
    """
    parsed = pages.select(
        "page_id", host_of("url").alias("host"), path_of("url").alias("path")
    )
    parsed = parsed.withColumn("address", F.unhex(F.md5(F.concat("host", "path"))))
    distinct_urls = settle(
        parsed.select("address", "host", "path").distinct(), "addresses"
    )
    vocabulary = settle(_with_host_words(vocabulary, distinct_urls), "vocabulary")
    url_words = settle(_segment_urls(distinct_urls, vocabulary, blocked_words), "words")
    examples = settle(_label_examples(url_words, blocked_words), "examples")
    scored = skew_safe_join(
        parsed,
        url_words.drop("host").join(block_log_odds(examples), "address"),
        ["address"],
    )
    return scored.withColumn("rule", _longest_matching_rule(rules)).select(
        *("page_id", "host", "path"),
        F.col("rule.name").alias("rule"),
        F.coalesce(
            "rule.verdict", F.when(F.col("log_odds") > 0, BLOCK), F.lit(ALLOW)
        ).alias("verdict"),
        (1 / (1 + F.exp(-F.col("log_odds")))).alias("block_probability"),
        *(
            F.coalesce(col_name, F.array()).alias(col_name)
            for col_name in ("host_words", "path_words")
        ),
    )

"""Language identification for web pages, combining four kinds of evidence with Bayes' rule.

    P(language | page)  is proportional to  P(text | language) P(declared | language) P(language | suffix, domain, host)

Only the text model needs labels. Each page's text-only prediction is a soft vote. Aggregated votes estimate the
reliability of the language declared in markup and the language distribution of each suffix, domain and host.
Distributions are arrays in the order of the model's languages.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.llm.frames import array_sum, settle
from feedwarden.llm.language_text import TextModel, text_log_likelihoods
from feedwarden.llm.web import declared_language, host_of, visible_text
from feedwarden.operators.joins import skew_safe_join

# The main language of selected country-code TLDs. This is only a prior, which the suffix's observed pages outweigh.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "de": "de",
    "es": "es",
    "fr": "fr",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "uk": "en",
}
_SUFFIX_CONFIDENCE = 0.8
_MARKUP_CONFIDENCE = 0.9


def _with_softmax(rows: DataFrame, logits: Column, output_col: str) -> DataFrame:
    """Add the softmax of ``logits`` as ``output_col``."""
    return (
        rows.withColumn(output_col, logits)
        .withColumn("scale", F.array_max(output_col))
        .withColumn(
            output_col,
            F.transform(output_col, lambda logit: F.exp(logit - F.col("scale"))),
        )
        .withColumn("scale", array_sum(output_col))
        .withColumn(
            output_col, F.transform(output_col, lambda weight: weight / F.col("scale"))
        )
        .drop("scale")
    )


def _sum_votes(votes: str, model: TextModel) -> Column:
    return F.array(*(F.sum(F.col(votes)[i]) for i in range(len(model.languages)))).cast(
        "array<double>"
    )


def _update_prior(
    rows: DataFrame, votes: str, without: str, strength: float
) -> DataFrame:
    """Update ``prior``, weighted as ``strength`` pages, with ``votes`` minus those counted later (``without``)."""
    remaining_votes = F.zip_with(
        votes, without, lambda total, excluded: F.greatest(total - excluded, F.lit(0.0))
    )
    return (
        rows.withColumn(
            "prior",
            F.zip_with(
                remaining_votes,
                "prior",
                lambda observed, prior: observed + strength * prior,
            ),
        )
        .withColumn("scale", array_sum("prior"))
        .withColumn(
            "prior", F.transform("prior", lambda weight: weight / F.col("scale"))
        )
        .drop("scale")
    )


def _host_priors(
    pages: DataFrame,
    model: TextModel,
    suffix_languages: Mapping[str, str],
    strength: float,
) -> DataFrame:
    """Return each host's ``host_votes`` and a ``prior`` estimated from its suffix and the other hosts in its domain."""
    hosts = (
        pages.filter("host != ''")
        .groupBy("host")
        .agg(_sum_votes("vote", model).alias("host_votes"))
        .withColumn(
            "domain",
            F.substring_index(F.regexp_replace("host", r"\.?(:\d*)?\z", ""), ".", -2),
        )
        .withColumn("suffix", F.substring_index("domain", ".", -1))
    )
    domains = hosts.groupBy("domain").agg(
        _sum_votes("host_votes", model).alias("domain_votes")
    )
    base_prior = F.lit(model.shares).cast("array<double>")
    for suffix, language in suffix_languages.items():
        if language in model.languages:
            suffix_prior = (1 - _SUFFIX_CONFIDENCE) * np.array(
                model.shares
            ) + _SUFFIX_CONFIDENCE * np.equal(model.languages, language)
            base_prior = F.when(
                F.col("suffix") == suffix, F.lit(suffix_prior.tolist())
            ).otherwise(base_prior)
    suffixes = hosts.groupBy("suffix").agg(
        _sum_votes("host_votes", model).alias("suffix_votes")
    )
    return (
        skew_safe_join(
            skew_safe_join(hosts, domains, ["domain"]),
            suffixes.withColumn("prior", base_prior),
            ["suffix"],
        )
        .transform(_update_prior, "suffix_votes", "domain_votes", strength)
        .transform(_update_prior, "domain_votes", "host_votes", strength)
        .select("host", "host_votes", "prior")
    )


def _markup_log_likelihoods(
    pages: DataFrame, model: TextModel, strength: float
) -> Column:
    """Estimate log P(``declared`` | language), or 0 if no known language is declared. Collects one row per language."""
    n_languages = len(model.languages)
    counts = strength * (
        _MARKUP_CONFIDENCE * np.eye(n_languages)
        + (1 - _MARKUP_CONFIDENCE) / max(n_languages, 1)
    )
    declared_pages = pages.filter(F.col("declared").isin(model.languages))
    for declared, votes in (
        declared_pages.groupBy("declared").agg(_sum_votes("vote", model)).collect()
    ):
        counts[model.languages.index(declared)] += votes
    lookup_table = np.vstack(
        [np.zeros(n_languages), np.log(counts / counts.sum(axis=0))]
    )
    row_index = F.coalesce(
        F.array_position(
            F.lit(model.languages).cast("array<string>"), F.col("declared")
        ),
        F.lit(0),
    )
    return F.slice(
        F.lit(lookup_table.ravel()),
        (row_index * n_languages + 1).cast("int"),
        n_languages,
    )


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Extract the input columns for ``identify_languages`` from each page's ``url`` and full ``html``."""
    return pages.select(
        "page_id",
        visible_text("html").alias("text"),
        host_of("url").alias("host"),
        declared_language("html").alias("declared"),
    )


def identify_languages(
    pages: DataFrame,
    model: TextModel,
    keys: Sequence[str] = ("page_id",),
    strength: float = 10.0,
    suffix_languages: Mapping[str, str] = SUFFIX_LANGUAGES,
) -> DataFrame:
    """Predict the most probable language of each row from its full ``text``, ``host`` and ``declared`` language.

    Returns one row per input row: its ``keys``, ``host``, ``declared``, ``text_language`` (the text-only prediction),
    ``language`` and its posterior ``confidence``. The prior is smoothed hierarchically, from the training distribution
    through the suffix and the domain (the last two labels) to the host; each level weights its parent as ``strength``
    pages. A page's own vote is excluded from its prior to avoid double counting.

    A text that is null or has no letters gets a null ``text_language`` and no vote, so only the other evidence is used.
    A null or empty host uses the training distribution as its prior. Ties are broken alphabetically, and a model with
    no languages returns nulls. Duplicate rows each vote, and other columns are ignored.
    """
    evidence = pages.select(
        F.struct(*keys).alias("key"),
        F.coalesce("host", F.lit("")).alias("host"),
        "declared",
        text_log_likelihoods(pages.sparkSession, model, F.col("text")).alias("by_text"),
    )
    has_text = F.array_min("by_text") < 0
    vote = F.when(has_text, F.col("vote")).otherwise(
        F.array_repeat(F.lit(0.0), len(model.languages))
    )
    evidence = settle(
        _with_softmax(evidence, F.col("by_text"), "vote").withColumn("vote", vote),
        "evidence",
    )

    with_priors = skew_safe_join(
        evidence, _host_priors(evidence, model, suffix_languages, strength), ["host"]
    ).withColumns(
        {
            "host_votes": F.coalesce("host_votes", "vote"),
            "prior": F.coalesce("prior", F.lit(model.shares)),
        }
    )
    markup_scores = _markup_log_likelihoods(evidence, model, strength)
    log_likelihoods = F.zip_with("by_text", markup_scores, lambda x, y: x + y)
    log_joint = F.zip_with(
        log_likelihoods,
        "prior",
        lambda log_likelihood, prior: log_likelihood + F.log(prior),
    )
    posteriors = _with_softmax(
        _update_prior(with_priors, "host_votes", "vote", strength),
        log_joint,
        "posterior",
    )

    def argmax_language(scores_col: str) -> Column:
        position = F.array_position(scores_col, F.array_max(scores_col)).cast("int")
        return F.get(F.lit(model.languages).cast("array<string>"), position - 1)

    return posteriors.select(
        *("key.*", "host", "declared"),
        F.when(has_text, argmax_language("by_text")).alias("text_language"),
        argmax_language("posterior").alias("language"),
        F.array_max("posterior").alias("confidence"),
    )

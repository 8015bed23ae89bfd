from statistics import mean

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedwarden.llm import queries
from feedwarden.llm.language import identify_languages, extract_page_features
from feedwarden.llm.language_text import fit_text_model
from tests.llm.support import pages, generate_text, table

# Two synthetic languages for testing.
SYLLABLES = {
    "de": ("sch", "ung", "keit", "ö", "ein"),
    "fr": ("eau", "oi", "que", "è", "aux"),
}


def make_labelled_df(spark, rows):
    return table(spark, rows, lang=pa.string(), text=pa.string())


def run_language_identification(spark, rows, model):
    return identify_languages(
        extract_page_features(pages(spark, rows)).withColumn("vote", F.lit("own")),
        model,
    ).collect()


def make_html_page(language=None, declared=None, words=40):
    lang_attribute = f" LANG='{declared}'" if declared else ""
    body = generate_text(1, words, SYLLABLES[language]) if language else "123 &amp;"
    return f"<html{lang_attribute}><script>{generate_text(2, 500, SYLLABLES['de'])}</script><p>{body}</p></html>"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_text(0, 400, syllables))
        for language, syllables in SYLLABLES.items()
    ]
    return fit_text_model(
        make_labelled_df(spark, [*rows, (None, "unlabelled"), ("de", None), ("fr", "")])
    )


@pytest.fixture(scope="module")
def judged(spark, model):
    cases = {
        "wrong markup": ("http://a.one.com/", make_html_page("fr", "de")),
        "markup alone": ("http://two.org/", make_html_page(declared="FR-ca")),
        "suffix alone": ("http://three.fr:8080/", make_html_page()),
        "host alone": ("http://b.four.net/", make_html_page()),
        "domain alone": ("http://c.four.net/", make_html_page()),
        "host against suffix": ("http://five.de/", make_html_page()),
        "nothing": (None, None),
        "unknown markup": ("no address", make_html_page(declared="xx")),
        "very long": (
            "http://six.org/",
            make_html_page("fr", words=200_000) + "<!--" * 50_000,
        ),
    }
    rows = [(page_id, *case) for page_id, case in enumerate(cases.values())]
    rows += [(None, "http://b.four.net/", make_html_page("fr", "fr"))] * 30 + [
        (100, "http://five.de/", make_html_page("fr", "fr"))
    ] * 12
    predictions = run_language_identification(spark, rows, model)
    assert len(predictions) == len(rows)
    return {
        name: next(row for row in predictions if row.page_id == page_id)
        for page_id, name in enumerate(cases)
    }


def test_sufficient_visible_text_overrides_incorrect_lang_attribute(judged):
    assert judged["wrong markup"][2:5] == ("de", "fr", "fr")
    assert judged["very long"].language == "fr"


@pytest.mark.parametrize(
    "case", ["markup alone", "suffix alone", "host alone", "domain alone"]
)
def test_page_without_text_falls_back_to_each_metadata_signal(judged, case):
    assert (judged[case].text_language, judged[case].language) == (None, "fr")


def test_priors_use_hierarchical_smoothing(judged):
    assert judged["host alone"].confidence == pytest.approx((30 + 10 * 0.5) / 40)
    assert judged["suffix alone"].confidence == pytest.approx(0.9)
    assert judged["host against suffix"][4:] == (
        "fr",
        pytest.approx((12 + 10 * 0.1) / 22),
    )


@pytest.mark.parametrize("case", ["nothing", "unknown markup"])
def test_ties_resolve_to_first_language(judged, case):
    assert judged[case][4:] == ("de", pytest.approx(0.5))


def test_empty_input_returns_no_rows_and_untrained_model_predicts_null(spark, model):
    assert run_language_identification(spark, [], model) == []
    untrained_model = fit_text_model(make_labelled_df(spark, []))
    assert run_language_identification(
        spark, [(1, "http://a.de/", make_html_page("de"))], untrained_model
    )[0][3:] == (None, None, None)


def test_query_identifies_languages_of_held_out_documents_and_all_pages(spark, samples):
    labels = dict(
        queries.read_table(spark, samples / "sf0.01", "documents")
        .select("doc_id", "lang")
        .collect()
    )
    predictions = queries.text_languages(spark, samples / "sf0.01").collect()
    assert sorted(row.doc_id for row in predictions if row.page_id is None) == sorted(
        labels
    )
    assert (
        mean(row.language == labels[row.doc_id] for row in predictions if row.held_out)
        >= 0.97
    )
    assert (
        mean(row.language == row.declared for row in predictions if row.doc_id is None)
        >= 0.95
    )

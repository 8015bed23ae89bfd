import math
from functools import cache

import pyarrow as pa

from feedwarden.llm import queries
from feedwarden.llm.segmentation import count_words, segment_names
from feedwarden.llm.urls import filter_urls
from tests.llm.support import pages, table

WORD_COUNTS = {
    "free": 90000,
    "now": 8000,
    "here": 7000,
    "no": 6000,
    "where": 500,
    "garden": 400,
    "news": 300,
    "lucky": 200,
}


def make_vocabulary_df(spark):
    return table(spark, list(WORD_COUNTS.items()), word=pa.string(), count=pa.int64())


@cache
def cheapest(name):
    """Return (cost, words) for the minimum-cost segmentation of a name."""
    total_count = sum(WORD_COUNTS.values())

    def segment_with_prefix(word):
        suffix_cost, suffix_words = cheapest(name[len(word) :])
        word_cost = (
            -math.log(WORD_COUNTS[word] / total_count)
            if word in WORD_COUNTS
            else math.log(total_count) + len(word) * math.log(26)
        )
        return word_cost + suffix_cost, [word, *suffix_words]

    return min(
        (segment_with_prefix(name[:end]) for end in range(1, len(name) + 1)),
        default=(0, []),
    )


def test_segmentation_minimizes_cost(spark):
    names = ["nowhere", "freegardennews", "zq", "luckyxyzfree", "a", "gardenx"]
    duplicated_names_df = table(
        spark, [(name,) for name in names * 2], name=pa.string()
    )
    actual = dict(
        segment_names(duplicated_names_df, make_vocabulary_df(spark)).collect()
    )
    assert actual == {name: cheapest(name)[1] for name in names}
    assert actual["nowhere"] == ["now", "here"]


def test_counts_only_standalone_words(spark):
    texts_df = table(
        spark,
        [("Free news, free! see freenews.example or a/b",), (None,)],
        text=pa.string(),
    )
    assert dict(count_words(texts_df).collect()) == {
        "free": 2,
        "news": 1,
        "see": 1,
        "or": 1,
    }


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/" + "ab" * 50_000
    cases = {
        "http://WWW.Example.NET/en/A?x=/de/#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "x://É.example.com/de/\n://b/": (
            "É.example.com",
            "/de/\n://b/",
            "example.com/de/",
            "block",
        ),
        "https://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow"),
        "://10.0.0.1/7": ("10.0.0.1", "/7", None, "allow"),
        "http://long.org" + long_path: ("long.org", long_path, None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(cases)]
    rows += [rows[0], (None, None, None)]
    results = filter_urls(
        pages(spark, rows), make_vocabulary_df(spark), queries.URL_RULES
    ).collect()
    assert len(results) == len(rows)
    assert {row.page_id: row[1:5] for row in results} == dict(
        enumerate(cases.values())
    ) | {None: cases[None]}


def test_classifier_blocks_concatenated_keywords_and_cooccurring_words(spark):
    hosts = [f"{word}lucky{i}" for word in ("casino", "poker") for i in range(15)]
    hosts += [f"gardennews{i}" for i in range(60)] + ["luckylucky", "threads"]
    rows = [
        (page_id, f"http://{host}.example/", None) for page_id, host in enumerate(hosts)
    ]
    results_by_host = {
        row.host.split(".")[0]: row
        for row in filter_urls(pages(spark, rows), make_vocabulary_df(spark)).collect()
    }
    assert results_by_host["casinolucky0"].host_words == ["casino", "lucky"]
    assert all(
        results_by_host[host].verdict == ("block" if "lucky" in host else "allow")
        for host in hosts
    )


def test_blocks_less_common_keywords_in_each_category(spark):
    blocked_hosts = ["adserver", "roulette", "tramadol", "hentai", "keygen", "phishing"]
    hosts = (
        blocked_hosts + [f"gardennews{i}" for i in range(20)] + ["specialist", "sussex"]
    )
    rows = [
        (page_id, f"http://{host}.example/", None) for page_id, host in enumerate(hosts)
    ]
    results = filter_urls(pages(spark, rows), make_vocabulary_df(spark)).collect()
    assert {hosts[row.page_id] for row in results if row.verdict == "block"} == set(
        blocked_hosts
    )


def test_host_without_seed_keyword_does_not_bias_its_own_prediction(spark):
    blocked_hosts = [f"casino-lucky{i}" for i in range(15)] + ["lucky-spin-palace"]
    hosts = blocked_hosts + [f"gardennews{i}" for i in range(60)] + ["quiet-river"]
    rows = [
        (page_id, f"http://{host}.example/", None) for page_id, host in enumerate(hosts)
    ]
    results = filter_urls(pages(spark, rows), make_vocabulary_df(spark)).collect()
    assert {hosts[row.page_id] for row in results if row.verdict == "block"} == set(
        blocked_hosts
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_urls(pages(spark, []), make_vocabulary_df(spark).limit(0)).count() == 0
    )


def test_query_classifies_every_sample_page(spark, samples):
    results = queries.url_verdicts(spark, samples / "sf0.01").collect()
    assert (
        len(results) == queries.read_table(spark, samples / "sf0.01", "pages").count()
    )
    assert {
        row.verdict for row in results if row.rule is None and "casino" in row.host
    } == {"block"}
    assert all(
        row.block_probability > 0.5
        for row in results
        if "spam-farm" in row.host or "adult-x" in row.host
    )
    assert {
        row.verdict for row in results if row.rule is None and "-" not in row.host
    } == {"allow"}

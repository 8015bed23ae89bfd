import re
from unittest import mock

import pytest

from feedwarden import cli
from feedwarden.sources import landing
from feedwarden.streaming.jobs import CveDetails
from tests.support import (
    to_multiset,
    make_cve,
    make_cve_page,
    jan,
    package,
    make_page,
    collect_multiset,
    table,
    write_tables,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_prints_queries_with_descriptions(capsys):
    cli.main(["list"])
    assert (
        "dash_top_cves: The ten highest-scored CVEs."
        in capsys.readouterr().out.splitlines()
    )


def test_query_accepts_as_of_and_saves_result(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", cve_raw=[make_cve_page([make_cve("a", score=9.0)], jan(2))]
    )
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "query",
            "top_severe_cves",
            "--input",
            input_dir,
            "--as-of",
            "2024-01-11T01:00+02:00",
            "--save",
            output_path,
        ]
    )
    assert collect_multiset(
        spark.read.parquet(output_path), "cve_id", "days_since_published"
    ) == to_multiset([("a", 9)])


def test_set_values_are_parsed_to_parameter_types(spark, tmp_path, capsys):
    input_dir = write_tables(
        tmp_path,
        packages_raw=[make_page([package(f"day{day}")], jan(day)) for day in (1, 2, 3)],
    )
    cli.main(
        [
            "query",
            "packages_time_travel",
            "--input",
            input_dir,
            "--set",
            "version=0",
            "--set",
            "at=2024-01-03",
        ]
    )
    assert set(re.findall(r"day\d", capsys.readouterr().out)) == {"day1", "day2"}


def test_query_rejects_unsupported_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["query", "ingest_audit", "--input", "anywhere", "--as-of", "2024-01-01"]
        )
    assert "takes no as_of" in capsys.readouterr().err


def test_stream_processes_available_data_and_exits(spark, tmp_path):
    table(spark, "cve_raw", [make_cve_page([make_cve("a")], jan(2))]).write.parquet(
        str(tmp_path / "in" / "cve_raw")
    )
    cli.main(
        [
            "stream",
            "cve_details",
            "--input",
            str(tmp_path / "in"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert CveDetails(spark, tmp_path / "out").read().count() == 1


def test_set_parses_search_filters_and_thresholds(spark, tmp_path, capsys):
    matching_cves = [
        make_cve(name, text=name, score=score)
        for name, score in (("alpha", 9.0), ("beta", 9.0), ("beta2", 1.0))
    ]
    input_dir = write_tables(
        tmp_path,
        cve_raw=[make_cve_page([*matching_cves, make_cve("gamma", score=9.0)], jan(2))],
    )
    cli.main(
        [
            "query",
            "search_cves",
            "--input",
            input_dir,
            "--set",
            "keywords=alpha,beta",
            "--set",
            "severity=CRITICAL",
        ]
    )
    assert re.findall(r"given\| *(\w+)", capsys.readouterr().out) == ["alpha", "beta"]
    cli.main(
        [
            "query",
            "check_freshness",
            "--input",
            input_dir,
            "--set",
            "max_age_hours=694.5",
        ]
    )
    assert re.search(r"cve_raw\|.*694.0\| *true", capsys.readouterr().out)


def test_job_exits_with_error_when_feed_fails(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in")
    argv = [
        "refresh",
        "--input",
        input_dir,
        "--output",
        str(tmp_path / "out"),
        "--as-of",
        "2024-01-31",
    ]
    with mock.patch.object(landing, "chosen_pages", side_effect=OSError("unreadable")):
        with pytest.raises(
            SystemExit, match="vuln_api_recent feed failed: OSError: unreadable"
        ):
            cli.main(argv)

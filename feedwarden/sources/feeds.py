"""Parse bronze pages into typed records. All parsers support batch and streaming DataFrames.

Malformed pages yield no records, unknown fields are ignored, and unparseable values become null. Records keep their
page's columns, except the payload, and gain ``payload_digest`` and their ``list_position`` in the page.

Bronze tables may contain duplicate pages. This does not affect selecting the top-ranked record per key. To list full
records, parse with ``distinct=True``. To count them by a few columns, use ``deduplicate_records``, which shuffles
those columns instead of the payloads.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.cvss import localized_text
from feedwarden.functions.payloads import json_objects, parse_payload
from feedwarden.functions.text import whole_number
from feedwarden.functions.times import parse_time
from feedwarden.sources import schemas
from feedwarden.sources.schemas import to_struct_ddl


def _get_fetch_key_columns(df: DataFrame) -> list[str]:
    return [
        name for name in ("fetched_at", "source", "repo_name") if name in df.columns
    ]


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by fetch key and payload, dropping all other columns."""
    return pages.select(*_get_fetch_key_columns(pages), "raw_data").distinct()


def with_digest(pages: DataFrame) -> DataFrame:
    """Add ``payload_digest``, an MD5 hash that identifies the payload after parsing."""
    return pages.withColumn("payload_digest", F.unhex(F.md5("raw_data")))


def get_page_key_columns(df: DataFrame) -> list[str]:
    """Return the key columns that identify a row's source page, including ``payload_digest``."""
    return ["payload_digest", *_get_fetch_key_columns(df)]


def deduplicate_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each record's page key, list position and ``columns``, removing duplicates from repeated pages."""
    return records.select(
        *get_page_key_columns(records), "list_position", *columns
    ).distinct()


def _explode_records(
    pages: DataFrame, records: Column, keep_empty: bool = False
) -> DataFrame:
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return with_digest(pages).select(
        "*", explode(records).alias("list_position", "record")
    )


# Cache these expressions because building one takes hundreds of JVM calls.
@cache
def _extract_field(path: str) -> Column:
    value = F.col(f"record.{path}")
    return parse_time(value) if path in schemas.TIME_FIELDS else value


@cache
def listed_objects(record_type: str) -> Column:
    """Parse each object in a JSON array payload as ``record_type``."""
    return json_objects(F.col("raw_data"), record_type)


@cache
def cve_objects(record_type: str) -> Column:
    """Parse each ``cve`` object in a payload's ``vulnerabilities`` array as ``record_type``."""
    entries = json_objects(
        F.col("raw_data"), f"struct<cve: {record_type}>", under="vulnerabilities"
    )
    return F.array_compact(entries["cve"])


@dataclass(frozen=True)
class ListParser:
    """Parser for JSON array payloads. ``record`` is the element schema; ``paths`` maps columns to field paths."""

    record: dict[str, str]
    paths: dict[str, str]

    def __call__(
        self,
        pages: DataFrame,
        columns: Iterable[str] = (),
        *,
        distinct: bool = False,
        keep_empty: bool = False,
    ) -> DataFrame:
        """Return one row per record. With ``keep_empty``, a page without records yields one row with a null position.

        Spark cannot prune fields inside an exploded payload, so pass only the required ``columns`` to reduce parsing.
        """
        paths = {name: self.paths[name] for name in columns or self.paths}
        fields = {
            name: self.record[name]
            for name in (path.partition(".")[0] for path in paths.values())
        }
        pages = deduplicate_pages(pages) if distinct else pages
        exploded = _explode_records(
            pages, listed_objects(to_struct_ddl(fields)), keep_empty
        )
        return exploded.withColumns(
            {name: _extract_field(path) for name, path in paths.items()}
        ).drop("raw_data", "record")


parse_package_records = ListParser(
    schemas.PACKAGE_RECORD,
    {
        "package_id": "id",
        "name": "name",
        "description": "description",
        "version": "version",
        "publisher_id": "publisher.id",
        "publisher_name": "publisher.name",
        "is_verified": "publisher.verified",
        "downloads": "downloads",
        "stars": "stars",
        "license": "license",
        "repository_url": "repository",
        "keywords": "keywords",
        "created_at": "created_at",
        "updated_at": "updated_at",
        "source_flagged": "_is_suspicious",
    },
)

parse_issue_records = ListParser(
    schemas.ISSUE_RECORD,
    {
        "issue_id": "id",
        "issue_number": "number",
        "title": "title",
        "state": "state",
        "body": "body",
        "author": "user.login",
        "comment_count": "comments",
        "created_at": "created_at",
        "updated_at": "updated_at",
        "closed_at": "closed_at",
        "labels": "labels.name",
        "pull_request_url": "pull_request.url",
    },
)

parse_release_records = ListParser(
    schemas.RELEASE_RECORD,
    {
        "release_id": "id",
        "tag": "tag_name",
        "name": "name",
        "release_notes": "body",
        "is_draft": "draft",
        "is_prerelease": "prerelease",
        "author": "author.login",
        "created_at": "created_at",
        "published_at": "published_at",
    },
)

parse_contributor_records = ListParser(
    schemas.CONTRIBUTOR_RECORD, {"login": "login", "contributions": "contributions"}
)

parse_event_records = ListParser(
    schemas.EVENT_RECORD,
    {
        "event_id": "id",
        "event_type": "type",
        "actor": "actor.login",
        "created_at": "created_at",
    },
)


def parse_cve_records(pages: DataFrame) -> DataFrame:
    """Parse responses into one row per CVE, with its English description and first CVSS 3.1 and 2 entries."""
    v3_entries = _extract_field("metrics.cvssMetricV31")
    v3_data = F.get(v3_entries, 0)["cvssData"]
    columns = {
        "cve_id": _extract_field("id"),
        "description": localized_text(_extract_field("descriptions")),
        "status": _extract_field("vulnStatus"),
        "published_date": _extract_field("published"),
        "last_modified": _extract_field("lastModified"),
        "has_v3": F.array_size(v3_entries) > 0,
        "v3_score": v3_data["baseScore"],
        "v3_severity": v3_data["baseSeverity"],
        "cvss_v3_vector": v3_data["vectorString"],
        "v2_score": F.get(_extract_field("metrics.cvssMetricV2.cvssData.baseScore"), 0),
        "reference_urls": _extract_field("references.url"),
    }
    exploded = _explode_records(pages, cve_objects(to_struct_ddl(schemas.CVE_RECORD)))
    return exploded.withColumns(columns).drop("raw_data", "record")


# Maps each repository counter to its payload field. "watchers_count" is unused because it duplicates the star count.
REPOSITORY_COUNTERS = {
    "stars": "stargazers_count",
    "forks": "forks_count",
    "open_issues": "open_issues_count",
    "watchers": "subscribers_count",
    "repo_size_kb": "size",
}


def parse_repository_records(
    pages: DataFrame, allow_quoted_numbers: bool = False
) -> DataFrame:
    """Parse each page into one repository row. All parsed fields are null for a malformed page.

    With ``allow_quoted_numbers``, string counters such as ``"12"`` are parsed as integers.
    """
    record_schema, counters = schemas.REPOSITORY_RECORD, {
        name: _extract_field(path) for name, path in REPOSITORY_COUNTERS.items()
    }
    if allow_quoted_numbers:
        record_schema = record_schema | dict.fromkeys(
            REPOSITORY_COUNTERS.values(), "string"
        )
        counters = {name: whole_number(text) for name, text in counters.items()}
    metadata = {
        "full_name": _extract_field("full_name"),
        "primary_language": _extract_field("language"),
        "repo_created_at": _extract_field("created_at"),
        "last_push_at": _extract_field("pushed_at"),
    }
    payload = parse_payload(F.col("raw_data"), to_struct_ddl(record_schema))
    return (
        _explode_records(pages, F.array(payload))
        .withColumns(counters | metadata)
        .drop("raw_data", "record")
    )

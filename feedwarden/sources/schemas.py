"""Declared schemas of the input tables and of the records in their payloads."""

# Columns stored with every response. Repository tables also include the name of the requested repository.
ENVELOPE = {
    "raw_data": "string",
    "source": "string",
    "fetched_at": "timestamp",
    "ingestion_date": "string",
    "status_code": "int",
    "record_count": "int",
}
REPOSITORY_ENVELOPE = {"repo_name": "string"} | ENVELOPE

BRONZE_TABLES = {
    "packages_raw": ENVELOPE,
    "cve_raw": ENVELOPE,
    "repository_raw": REPOSITORY_ENVELOPE,
    "issues_raw": REPOSITORY_ENVELOPE,
    "releases_raw": REPOSITORY_ENVELOPE,
    "contributors_raw": REPOSITORY_ENVELOPE,
    "repo_events_raw": REPOSITORY_ENVELOPE,
}
# These tables' payloads are JSON objects; all others hold arrays.
OBJECT_PAYLOAD_TABLES = ("cve_raw", "repository_raw")

RESPONSE = {
    "fetch_id": "bigint",
    "source": "string",
    "endpoint": "string",
    "page_no": "int",
    "status_code": "int",
    "fetched_at": "timestamp",
    "headers": "array<struct<name: string, value: string>>",
    "body": "string",
}

INPUT_TABLES = BRONZE_TABLES | {
    "api_responses": RESPONSE,
    "package_downloads": {
        "package_id": "string",
        "snapshot_date": "date",
        "downloads": "bigint",
    },
    "package_reviews": {
        "review_id": "bigint",
        "package_id": "string",
        "reviewer": "string",
        "review_status": "string",
        "reviewer_notes": "string",
        "reviewed_at": "timestamp",
    },
    "package_versions": {
        "version_id": "bigint",
        "package_id": "string",
        "version": "string",
        "repo_name": "string",
        "release_tag": "string",
        "published_at": "timestamp",
    },
    "version_downloads": {
        "version_id": "bigint",
        "download_date": "date",
        "downloads": "bigint",
    },
}

# Record fields for each feed. Timestamp fields are read as strings and parsed afterwards.
TIME_FIELDS = (
    "created_at",
    "updated_at",
    "closed_at",
    "pushed_at",
    "published_at",
    "published",
    "lastModified",
)

PACKAGE_RECORD = {
    "id": "string",
    "name": "string",
    "description": "string",
    "version": "string",
    "publisher": "struct<id: string, name: string, verified: boolean>",
    "downloads": "bigint",
    "stars": "int",
    "created_at": "string",
    "updated_at": "string",
    "license": "string",
    "repository": "string",
    "keywords": "array<string>",
    "_synthetic": "boolean",
    "_is_suspicious": "boolean",
}

_CVSS_ENTRIES = "array<struct<cvssData: struct<vectorString: string, baseScore: double, baseSeverity: string>>>"
CVE_RECORD = {
    "id": "string",
    "sourceIdentifier": "string",
    "published": "string",
    "lastModified": "string",
    "vulnStatus": "string",
    "descriptions": "array<struct<lang: string, value: string>>",
    "metrics": f"struct<cvssMetricV31: {_CVSS_ENTRIES}, cvssMetricV2: {_CVSS_ENTRIES}>",
    "references": "array<struct<url: string>>",
}

REPOSITORY_RECORD = {
    "id": "bigint",
    "name": "string",
    "full_name": "string",
    "description": "string",
    "stargazers_count": "int",
    "forks_count": "int",
    "open_issues_count": "int",
    "subscribers_count": "int",
    "watchers_count": "int",
    "size": "int",
    "language": "string",
    "created_at": "string",
    "updated_at": "string",
    "pushed_at": "string",
}

ISSUE_RECORD = {
    "id": "bigint",
    "number": "int",
    "title": "string",
    "state": "string",
    "created_at": "string",
    "updated_at": "string",
    "closed_at": "string",
    "body": "string",
    "user": "struct<login: string>",
    "labels": "array<struct<name: string>>",
    "pull_request": "struct<url: string>",
    "comments": "int",
}

RELEASE_RECORD = {
    "id": "bigint",
    "tag_name": "string",
    "name": "string",
    "body": "string",
    "draft": "boolean",
    "prerelease": "boolean",
    "created_at": "string",
    "published_at": "string",
    "author": "struct<login: string>",
}

CONTRIBUTOR_RECORD = {"login": "string", "contributions": "bigint"}

EVENT_RECORD = {
    "id": "string",
    "type": "string",
    "actor": "struct<login: string>",
    "created_at": "string",
}


def to_schema_ddl(columns: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def to_struct_ddl(fields: dict[str, str]) -> str:
    """Build a DDL struct type string from a mapping of field names to data types."""
    return f"struct<{to_schema_ddl(fields)}>"

"""Schema drift detection for new feed fields that the declared schema would silently ignore."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.payloads import parse_payload
from feedwarden.operators.joins import union_with_label
from feedwarden.sources.feeds import (
    cve_objects,
    listed_objects,
    get_page_key_columns,
    with_digest,
)
from feedwarden.sources.schemas import CVE_RECORD, PACKAGE_RECORD, REPOSITORY_RECORD

_JSON_OBJECT_TYPE = "map<string, string>"


def profile_field_usage(
    pages: DataFrame, records: Column, declared_fields: Collection[str]
) -> DataFrame:
    """Return each top-level field's record count and first and last seen times. ``records`` is an array of maps."""
    field_names = F.flatten(
        F.transform(records, lambda record: F.array_distinct(F.map_keys(record)))
    )
    hashed_df = with_digest(pages)
    deduped_df = hashed_df.select(
        *get_page_key_columns(hashed_df), field_names.alias("names")
    ).distinct()
    # Use explode_outer so Spark does not infer a filter on "names", which would parse every page again.
    fields = deduped_df.select(
        "fetched_at", F.explode_outer("names").alias("field_name")
    ).dropna(subset="field_name")
    return fields.groupBy("field_name").agg(
        F.col("field_name").isin(*declared_fields).alias("is_declared"),
        F.count("*").alias("records"),
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
    )


def detect_schema_drift(
    package_pages: DataFrame, cve_pages: DataFrame, repository_pages: DataFrame
) -> DataFrame:
    """Run ``profile_field_usage`` on the package, CVE and repository feeds and union the results."""
    repository_records = F.array(parse_payload(F.col("raw_data"), _JSON_OBJECT_TYPE))
    usage_by_table = {
        "packages_raw": profile_field_usage(
            package_pages, listed_objects(_JSON_OBJECT_TYPE), PACKAGE_RECORD
        ),
        "cve_raw": profile_field_usage(
            cve_pages, cve_objects(_JSON_OBJECT_TYPE), CVE_RECORD
        ),
        "repository_raw": profile_field_usage(
            repository_pages, repository_records, REPOSITORY_RECORD
        ),
    }
    return union_with_label(usage_by_table, "table_name")

"""Reports on repository issues, contributors and activity."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.risk import triggered_rule_names
from feedwarden.functions.text import array_contains_all, array_contains_any
from feedwarden.functions.times import utc_date
from feedwarden.operators.joins import union_all
from feedwarden.operators.ordering import paginate
from feedwarden.operators.selection import top_k_per_key, top_k_rows
from feedwarden.sources.feeds import (
    deduplicate_records,
    parse_event_records,
    parse_issue_records,
)
from feedwarden.tables.repositories import is_open, latest_counters_order

# Labels used to search for security issues, and the broader set that the feed profile matches case-insensitively.
SECURITY_SEARCH_LABELS = ("security", "vulnerability", "cve")
SECURITY_FEED_LABELS = (*SECURITY_SEARCH_LABELS, "exploit", "malicious")


def recent_snapshots(metrics: DataFrame, k: int = 5) -> DataFrame:
    """Return the latest ``k`` parseable metric snapshots per repository."""
    latest = top_k_per_key(
        metrics.dropna(subset="repo_name"), ["repo_name"], latest_counters_order(), k
    )
    return latest.select(
        "repo_name",
        "row_rank",
        "snapshot_at",
        "stars",
        "forks",
        "open_issues",
        "watchers",
    )


def issue_overview(issues: DataFrame) -> DataFrame:
    """Return a single row with open, closed, pull request, security-related and total issue counts."""
    return issues.agg(
        F.count_if(is_open()).alias("open_issues"),
        F.count_if(F.col("state") == "closed").alias("closed_issues"),
        F.count_if("is_pull_request").alias("pull_requests"),
        F.count_if("is_security_related").alias("security_related"),
        F.count("*").alias("total_issues"),
    )


def issues_by_label(issues: DataFrame) -> DataFrame:
    """Count total and open issues per label. Duplicate labels on an issue count once."""
    issue_labels = issues.select(
        F.explode(F.array_distinct("labels")).alias("label"), "state"
    ).dropna(subset="label")
    return issue_labels.groupBy("label").agg(
        F.count("*").alias("issues"), F.count_if(is_open()).alias("open_issues")
    )


def issues_by_state(issues: DataFrame) -> DataFrame:
    """Count total and security-related issues and pull requests per state."""
    return issues.groupBy("state", "is_pull_request").agg(
        F.count("*").alias("issue_count"),
        F.count_if("is_security_related").alias("security_related"),
    )


def recent_security_issues(issues: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most recently created security issues across all repositories."""
    sort_order = [F.desc("created_at"), "repo_name", F.asc_nulls_last("issue_id")]
    latest_issues = top_k_rows(issues.filter("is_security_related"), sort_order, k)
    return latest_issues.select(
        "row_rank",
        "repo_name",
        "issue_number",
        "title",
        "state",
        "labels",
        "days_open",
        "created_at",
    )


def issue_feed_profile(pages: DataFrame) -> DataFrame:
    """Summarize raw issue counts per fetch. Any issue that is not open counts as closed; empty fetches yield zeros."""
    has_security_label = F.exists(
        "labels", lambda label: F.lower(label).isin(*SECURITY_FEED_LABELS)
    )
    records = parse_issue_records(pages, ["state", "labels"], keep_empty=True)
    issues = deduplicate_records(
        records, is_open().alias("is_open"), has_security_label.alias("is_tagged")
    )
    total_count = F.count("list_position")
    open_count = F.count_if("is_open")
    return issues.groupBy("repo_name", "fetched_at").agg(
        total_count.alias("total_issues"),
        open_count.alias("open_issues"),
        (total_count - open_count).alias("closed_issues"),
        F.count_if("is_tagged").alias("security_tagged"),
    )


def build_issue_filter(
    *,
    state: str | None = None,
    any_label: Sequence[str] = (),
    all_labels: Sequence[str] = ()
) -> Column:
    """Build an issue filter predicate. States and labels must match exactly."""
    condition = F.lit(True) if state is None else F.col("state") == state
    if any_label:
        condition &= array_contains_any(F.col("labels"), any_label)
    if all_labels:
        condition &= array_contains_all(F.col("labels"), all_labels)
    return condition


def filter_issues(
    issues: DataFrame, filters: Mapping[str, Column], page_size: int = 100
) -> DataFrame:
    """Apply named filters in a single scan and paginate matches per filter and repository, latest update first."""
    group_keys = ["filter_name", "repo_name"]
    issue_columns = ["issue_id", "title", "state"]
    matches = issues.select(
        F.explode(triggered_rule_names(filters)).alias("filter_name"),
        "repo_name",
        *issue_columns,
        "updated_at"
    )
    paginated = paginate(
        matches,
        group_keys,
        [F.desc("updated_at"), *map(F.asc_nulls_last, issue_columns)],
        page_size,
    )
    return paginated.select(
        *group_keys, "row_rank", "page_no", *issue_columns, "updated_at"
    )


def top_contributors(contributors: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` contributors per repository by contribution count."""
    ranked = top_k_per_key(
        contributors,
        ["repo_name"],
        [F.desc("contributions"), F.asc_nulls_last("login")],
        k,
    )
    return ranked.select("repo_name", "row_rank", "login", "contributions")


def estimate_active_actors(pages: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct actors per repository and month. A null in either column marks the total over that dimension.

    One HyperLogLog sketch is built per repository and month, and the totals merge those sketches. A sketch has at
    most 2 ** ``precision`` registers, which by default gives a standard error of 0.8%.
    """
    events = parse_event_records(pages, ["actor", "created_at"]).dropna(subset="actor")
    month = F.trunc(utc_date(F.col("created_at")), "month").alias("month_start")
    sketch = F.hll_sketch_agg(F.xxhash64("actor"), precision).alias("sketch")
    sketches = (
        events.groupBy("repo_name", month).agg(sketch).dropna(subset="month_start")
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_actors")
    grouping_sets = [["repo_name", "month_start"], ["repo_name"], ["month_start"]]
    return union_all(
        [
            sketches.groupingSets(grouping_sets, "repo_name", "month_start").agg(
                estimate
            ),
            sketches.agg(estimate),
        ]
    )

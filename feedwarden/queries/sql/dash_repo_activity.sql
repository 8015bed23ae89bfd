SELECT repo_name, stars, forks, open_issues, watchers, snapshot_date
FROM silver_repo_metrics WHERE repo_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY repo_name
    ORDER BY snapshot_at DESC, stars DESC, forks DESC, open_issues DESC, watchers DESC, snapshot_date DESC) = 1

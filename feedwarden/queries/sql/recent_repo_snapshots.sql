SELECT repo_name,
       row_number() OVER (PARTITION BY repo_name
                          ORDER BY snapshot_at DESC, stars DESC, forks DESC, open_issues DESC, watchers DESC)::INTEGER
           AS row_rank,
       snapshot_at, stars, forks, open_issues, watchers
FROM silver_repo_metrics WHERE repo_name IS NOT NULL QUALIFY row_rank <= 5

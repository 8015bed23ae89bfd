SELECT row_number() OVER (ORDER BY created_at DESC, repo_name, issue_id)::INTEGER AS row_rank,
       repo_name, issue_number, title, state, labels, days_open, created_at
FROM silver_issues WHERE is_security_related QUALIFY row_rank <= 10

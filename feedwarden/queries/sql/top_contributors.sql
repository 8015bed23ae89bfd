SELECT repo_name, row_number() OVER (PARTITION BY repo_name ORDER BY contributions DESC, login)::INTEGER AS row_rank,
       login, contributions
FROM silver_contributors QUALIFY row_rank <= 5

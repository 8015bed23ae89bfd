SELECT table_name,
       row_number() OVER (PARTITION BY table_name ORDER BY fetched_at DESC, source, repo_name)::INTEGER AS row_rank,
       repo_name, source, fetched_at::TIMESTAMP AS fetched_at, count(*) AS responses,
       coalesce(sum(record_count), 0)::BIGINT AS records
FROM bronze_rows GROUP BY table_name, repo_name, source, bronze_rows.fetched_at QUALIFY row_rank <= 5

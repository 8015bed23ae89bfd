SELECT repo_name, r ->> 'login' AS login, TRY_CAST((r -> 'contributions')::VARCHAR AS BIGINT) AS contributions,
       (position - 1)::INTEGER AS list_position, fetched_at::TIMESTAMP AS _ingested_at
FROM (SELECT *, unnest(items) AS r, generate_subscripts(items, 1) AS position
      FROM (SELECT *, list_filter(CASE WHEN json_valid(raw_data) THEN json_extract(raw_data, '$[*]') END,
                                  lambda item: json_type(item) = 'OBJECT') AS items
            FROM (SELECT DISTINCT repo_name, raw_data, source, fetched_at FROM contributors_raw
                  QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY repo_name))))

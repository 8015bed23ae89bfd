SELECT event_id, repo_name, event_type, actor, created_at, fetched_at AS _ingested_at,
       count(*) OVER (PARTITION BY event_id) AS deliveries
FROM event_records WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY fetched_at, repo_name) = 1

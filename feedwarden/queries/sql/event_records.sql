-- Every delivery of an event in every distinct, unbroken page.
SELECT r ->> 'id' AS event_id, repo_name, r ->> 'type' AS event_type, r ->> '$.actor.login' AS actor,
       TRY_CAST(r ->> 'created_at' AS TIMESTAMPTZ)::TIMESTAMP AS created_at, fetched_at::TIMESTAMP AS fetched_at
FROM (SELECT *, unnest(CASE WHEN json_valid(raw_data) THEN json_extract(raw_data, '$[*]') END) AS r
      FROM (SELECT DISTINCT repo_name, raw_data, source, fetched_at FROM repo_events_raw))
WHERE json_type(r) = 'OBJECT'

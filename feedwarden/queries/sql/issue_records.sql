-- Every issue in every distinct, unbroken page, over all fetches.
SELECT repo_name, TRY_CAST((r -> 'id')::VARCHAR AS BIGINT) AS issue_id,
       TRY_CAST((r -> 'number')::VARCHAR AS INTEGER) AS issue_number, r ->> 'title' AS title, r ->> 'state' AS state,
       r ->> 'body' AS body, r ->> '$.user.login' AS author,
       TRY_CAST((r -> 'comments')::VARCHAR AS INTEGER) AS comment_count,
       TRY_CAST(r ->> 'created_at' AS TIMESTAMPTZ)::TIMESTAMP AS created_at,
       TRY_CAST(r ->> 'updated_at' AS TIMESTAMPTZ)::TIMESTAMP AS updated_at,
       TRY_CAST(r ->> 'closed_at' AS TIMESTAMPTZ)::TIMESTAMP AS closed_at,
       CASE WHEN json_type(r, '$.labels') = 'ARRAY'
            THEN list_transform(json_extract(r, '$.labels[*]'), lambda l: l ->> 'name') END AS labels,
       (r ->> '$.pull_request.url') IS NOT NULL AS is_pull_request, fetched_at::TIMESTAMP AS _ingested_at,
       CASE WHEN list_has_any(labels, ['security', 'vulnerability', 'cve', 'bug', 'critical']) THEN true
            WHEN list_count(labels) = len(labels) THEN false END AS is_security_related
FROM (SELECT *, unnest(CASE WHEN json_valid(raw_data) THEN json_extract(raw_data, '$[*]') END) AS r
      FROM (SELECT DISTINCT repo_name, raw_data, source, fetched_at FROM issues_raw))
WHERE json_type(r) = 'OBJECT'

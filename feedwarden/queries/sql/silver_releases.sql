SELECT repo_name, TRY_CAST((r -> 'id')::VARCHAR AS BIGINT) AS release_id, r ->> 'tag_name' AS tag,
       r ->> 'name' AS name, r ->> 'body' AS release_notes, TRY_CAST((r -> 'draft')::VARCHAR AS BOOLEAN) AS is_draft,
       TRY_CAST((r -> 'prerelease')::VARCHAR AS BOOLEAN) AS is_prerelease, r ->> '$.author.login' AS author,
       TRY_CAST(r ->> 'created_at' AS TIMESTAMPTZ)::TIMESTAMP AS created_at,
       TRY_CAST(r ->> 'published_at' AS TIMESTAMPTZ)::TIMESTAMP AS published_at,
       fetched_at::TIMESTAMP AS _ingested_at,
       regexp_matches(lower(release_notes), 'security|cve|vulnerability') AS is_security_release
FROM (SELECT *, unnest(CASE WHEN json_valid(raw_data) THEN json_extract(raw_data, '$[*]') END) AS r
      FROM (SELECT DISTINCT repo_name, raw_data, source, fetched_at FROM releases_raw
            QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY repo_name)))
WHERE json_type(r) = 'OBJECT'

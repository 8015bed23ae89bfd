-- Every record of every distinct, unbroken registry page.
SELECT fetched_at::TIMESTAMP AS fetched_at,
       fetched_at = (SELECT max(fetched_at) FROM packages_raw) AS is_newest,
       md5(raw_data) AS page, position,
       r ->> 'id' AS package_id, r ->> 'name' AS name, r ->> 'description' AS description,
       r ->> 'version' AS version, r ->> '$.publisher.id' AS publisher_id, r ->> '$.publisher.name' AS publisher_name,
       TRY_CAST((r -> '$.publisher.verified')::VARCHAR AS BOOLEAN) AS is_verified,
       TRY_CAST((r -> 'downloads')::VARCHAR AS BIGINT) AS downloads,
       TRY_CAST((r -> 'stars')::VARCHAR AS INTEGER) AS stars,
       r ->> 'license' AS license, r ->> 'repository' AS repository_url,
       CASE WHEN json_type(r, '$.keywords') = 'ARRAY' THEN r ->> '$.keywords[*]' END AS keywords,
       TRY_CAST(r ->> 'created_at' AS TIMESTAMPTZ)::TIMESTAMP AS created_at,
       TRY_CAST(r ->> 'updated_at' AS TIMESTAMPTZ)::TIMESTAMP AS updated_at,
       TRY_CAST((r -> '_is_suspicious')::VARCHAR AS BOOLEAN) AS source_flagged,
       json_keys(r) AS fields
FROM (SELECT *, unnest(items) AS r, generate_subscripts(items, 1) AS position
      FROM (SELECT *, CASE WHEN json_valid(raw_data) THEN json_extract(raw_data, '$[*]') END AS items
            FROM (SELECT DISTINCT raw_data, source, fetched_at FROM packages_raw)))
WHERE json_type(r) = 'OBJECT'

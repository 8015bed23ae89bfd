WITH broken AS (
    SELECT raw_data FROM packages_raw
    WHERE fetched_at = (SELECT max(fetched_at) FROM packages_raw)
      AND CASE WHEN json_valid(raw_data) THEN json_type(raw_data) <> 'ARRAY' ELSE true END)
SELECT package_id, name, publisher_id, risk_score, _updated_at AS last_seen_at,
       NOT EXISTS (SELECT 1 FROM broken) AS is_certain
FROM history_current_versions
WHERE _updated_at < (SELECT max(fetched_at) FROM packages_raw)
  AND package_id NOT IN (SELECT unnest(regexp_extract_all(raw_data, '"id"\s*:\s*"([^"]*)"', 1)) FROM broken)

-- Every CVE record of every distinct, unbroken page.
SELECT fetched_at::TIMESTAMP AS fetched_at, source, md5(raw_data) AS page, (position - 1)::INTEGER AS list_position,
       r ->> 'id' AS cve_id,
       list_filter(json_extract(r, '$.descriptions[*]'), lambda d: (d ->> 'lang') = 'en')[1] ->> 'value' AS description,
       r ->> 'vulnStatus' AS status,
       TRY_CAST(r ->> 'published' AS TIMESTAMPTZ)::TIMESTAMP AS published_date,
       TRY_CAST(r ->> 'lastModified' AS TIMESTAMPTZ)::TIMESTAMP AS last_modified,
       json_array_length(r, '$.metrics.cvssMetricV31') > 0 AS has_v3,
       TRY_CAST((r -> '$.metrics.cvssMetricV31[0].cvssData.baseScore')::VARCHAR AS DOUBLE) AS v3_score,
       r ->> '$.metrics.cvssMetricV31[0].cvssData.baseSeverity' AS v3_label,
       r ->> '$.metrics.cvssMetricV31[0].cvssData.vectorString' AS cvss_v3_vector,
       coalesce(v3_score, TRY_CAST((r -> '$.metrics.cvssMetricV2[0].cvssData.baseScore')::VARCHAR AS DOUBLE))
           AS cvss_score,
       coalesce(v3_label, CASE WHEN cvss_score >= 9 THEN 'CRITICAL' WHEN cvss_score >= 7 THEN 'HIGH'
                               WHEN cvss_score >= 4 THEN 'MEDIUM' WHEN cvss_score > 0 THEN 'LOW'
                               ELSE 'UNKNOWN' END) AS severity,
       CASE WHEN json_type(r, '$.references') = 'ARRAY'
            THEN list_transform(json_extract(r, '$.references[*]'), lambda x: x ->> 'url') END AS reference_urls,
       json_keys(r) AS fields
FROM (SELECT *, unnest(items) AS r, generate_subscripts(items, 1) AS position
      FROM (SELECT *, list_filter(
                CASE WHEN json_valid(raw_data) THEN json_extract(raw_data, '$.vulnerabilities[*].cve') END,
                lambda item: json_type(item) = 'OBJECT') AS items
            FROM (SELECT DISTINCT raw_data, source, fetched_at FROM cve_raw)))

SELECT cve_id, row_number() OVER earlier::INTEGER AS revision_no, last_modified, first_seen_at, status, cvss_score,
       severity, last_value(cvss_score IGNORE NULLS) OVER earlier AS previous_score,
       lag(severity) OVER earlier AS previous_severity, coalesce(cvss_score > previous_score, false) AS score_raised
FROM (SELECT *, min(fetched_at) OVER (PARTITION BY cve_id, last_modified) AS first_seen_at
      FROM cve_records WHERE cve_id IS NOT NULL AND last_modified IS NOT NULL
      QUALIFY row_number() OVER (
          PARTITION BY cve_id, last_modified ORDER BY fetched_at DESC, source, page, list_position) = 1)
WINDOW earlier AS (PARTITION BY cve_id ORDER BY last_modified ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)

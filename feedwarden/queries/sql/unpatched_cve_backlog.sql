SELECT summary_date, count(*) AS known_cves, count(*) FILTER (is_unpatched) AS unpatched_cves,
       count(*) FILTER (is_unpatched AND severity = 'CRITICAL') AS unpatched_critical_cves,
       avg(summary_date - disclosed_date) FILTER (is_unpatched) AS avg_days_unpatched
FROM (SELECT *, coalesce(patch_released_date > summary_date, true) AS is_unpatched
      FROM (SELECT *, unnest(generate_series(disclosed_date, DATE '2024-01-31', INTERVAL 1 DAY))::DATE AS summary_date
            FROM vulnerability_timeline))
GROUP BY summary_date

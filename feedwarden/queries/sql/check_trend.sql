SELECT summary_date, metric, lag(current_value) OVER (PARTITION BY metric ORDER BY summary_date) AS previous_value,
       current_value, current_value - previous_value AS step_change, 5 * abs(step_change) <= previous_value AS passed
FROM (SELECT summary_date,
             unnest(['security_score', 'suspicious_packages', 'critical_cves', 'open_security_issues']) AS metric,
             unnest([security_score, suspicious_packages, critical_cves, open_security_issues]) AS current_value
      FROM score_trend_backfill)
QUALIFY previous_value IS NOT NULL

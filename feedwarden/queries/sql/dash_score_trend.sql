SELECT *, CASE WHEN security_score >= 80 THEN 'Good' WHEN security_score >= 60 THEN 'Moderate'
               WHEN security_score >= 40 THEN 'Elevated Risk' ELSE 'Critical' END AS status
FROM score_trend_backfill

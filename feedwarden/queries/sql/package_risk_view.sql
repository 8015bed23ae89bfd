SELECT package_id, name, len(pattern_flags || signal_flags)::INTEGER AS risk_score,
       pattern_flags || signal_flags AS risk_flags, risk_score > 0 AS is_suspicious,
       round(latest_zscore::DECIMAL(20, 9), 2)::DECIMAL(5, 2) AS download_zscore,
       description_changed, publisher_changed, (DATE '2024-01-31' - created_at::DATE)::INTEGER AS days_since_creation,
       TIMESTAMP '2024-01-31 06:00' AS _scored_at
FROM patterned_packages
JOIN takeover_signals USING (package_id)
LEFT JOIN (SELECT package_id, download_zscore AS latest_zscore FROM download_velocity_anomalies
           QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY package_id)) USING (package_id)
WHERE is_best

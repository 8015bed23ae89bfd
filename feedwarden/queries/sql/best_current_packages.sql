-- The best record of each id in the newest snapshot.
SELECT *, len(flags_now)::INTEGER AS risk_score FROM flagged_package_records WHERE is_newest AND is_best

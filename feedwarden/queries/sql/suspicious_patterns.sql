SELECT package_id, name, pattern_flags AS risk_flags, len(pattern_flags)::INTEGER AS risk_score FROM patterned_packages

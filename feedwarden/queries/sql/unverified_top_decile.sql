SELECT package_id, name, publisher_id, downloads,
       (SELECT list(downloads ORDER BY downloads DESC)[(count(*) + 9) // 10]
        FROM best_current_packages WHERE downloads IS NOT NULL) AS cutoff
FROM best_current_packages WHERE NOT is_verified AND downloads >= cutoff

SELECT repo_stars, repo_forks, repo_open_issues, total_packages, suspicious_packages, total_cves, critical_cves,
       open_security_issues
FROM gold_daily_summary

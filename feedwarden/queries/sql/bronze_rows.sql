-- The stored rows of all bronze tables.
SELECT 'packages_raw' AS table_name, * FROM packages_raw
UNION ALL BY NAME SELECT 'cve_raw' AS table_name, * FROM cve_raw
UNION ALL BY NAME SELECT 'repository_raw' AS table_name, * FROM repository_raw
UNION ALL BY NAME SELECT 'issues_raw' AS table_name, * FROM issues_raw
UNION ALL BY NAME SELECT 'releases_raw' AS table_name, * FROM releases_raw
UNION ALL BY NAME SELECT 'contributors_raw' AS table_name, * FROM contributors_raw
UNION ALL BY NAME SELECT 'repo_events_raw' AS table_name, * FROM repo_events_raw

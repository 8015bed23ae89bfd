SELECT unnest(['packages_raw', 'cve_raw', 'repository_raw', 'issues_raw', 'releases_raw', 'contributors_raw',
               'repo_events_raw']) AS table_name

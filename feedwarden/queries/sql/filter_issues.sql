SELECT filter_name, repo_name,
       row_number() OVER (PARTITION BY filter_name, repo_name ORDER BY updated_at DESC, issue_id, title, state)
           AS row_rank,
       (row_rank + 99) // 100 AS page_no, issue_id, title, state, updated_at
FROM (SELECT 'security_any' AS filter_name, * FROM silver_issues
      WHERE list_has_any(labels, ['security', 'vulnerability', 'cve'])
      UNION ALL
      SELECT 'security_all', * FROM silver_issues WHERE list_has_all(labels, ['security', 'vulnerability', 'cve'])
      UNION ALL
      SELECT 'open', * FROM silver_issues WHERE state = 'open')

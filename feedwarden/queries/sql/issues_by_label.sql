SELECT label, count(*) AS issues, count(*) FILTER (state = 'open') AS open_issues
FROM (SELECT unnest(list_distinct(labels)) AS label, state FROM silver_issues)
WHERE label IS NOT NULL GROUP BY label

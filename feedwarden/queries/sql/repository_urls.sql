-- The repository that each package or CVE URL names, where it names one.
SELECT url, regexp_replace(path, '\.git$', '') AS repo_name
FROM (SELECT url, regexp_extract(lower(url), '^https://code\.example/([^/#?]+/[^/#?]+)', 1) AS path
      FROM (SELECT repository_url AS url FROM silver_packages
            UNION SELECT unnest(reference_urls) FROM silver_cve_details))
WHERE path <> ''

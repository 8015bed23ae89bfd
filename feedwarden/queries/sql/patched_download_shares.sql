WITH public AS (SELECT lower(repo_name) AS repo, * FROM silver_releases
                WHERE is_draft IS NOT TRUE AND published_at IS NOT NULL)
SELECT cve_id, f.repo AS repo_name, days_after_fix, download_date AS measured_on, sum(n)::BIGINT AS total_downloads,
       coalesce(sum(n) FILTER (released_at >= fixed_at), 0)::BIGINT AS patched_downloads,
       patched_downloads / total_downloads AS patched_share
FROM (SELECT cve_id, repo, min(published_at) AS fixed_at, unnest([7, 30]) AS days_after_fix
      FROM (SELECT upper(unnest(regexp_extract_all(lower(release_notes), 'cve-[0-9]{4}-[0-9]{4,}'))) AS cve_id, *
            FROM public)
      GROUP BY cve_id, repo) AS f
JOIN (SELECT repo, tag, min(published_at) AS released_at FROM public GROUP BY ALL) AS t USING (repo)
JOIN package_versions AS v ON lower(v.repo_name) = t.repo AND v.release_tag = t.tag
JOIN (SELECT version_id, download_date, max(downloads) AS n FROM version_downloads GROUP BY ALL HAVING n > 0) AS d
  ON d.version_id = v.version_id AND download_date = fixed_at::DATE + days_after_fix
GROUP BY cve_id, f.repo, days_after_fix, download_date

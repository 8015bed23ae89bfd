-- Registry records with their flags today, at their own snapshot's time, and under the refresh rules.
SELECT *,
       list_filter([crypto, short, unverified, new_now, warned], lambda f: f IS NOT NULL) AS flags_now,
       list_filter([crypto, short, unverified, new_then, warned], lambda f: f IS NOT NULL) AS flags_then,
       list_filter([refresh_crypto, short, unverified, warned], lambda f: f IS NOT NULL) AS refresh_flags,
       package_id IS NOT NULL AND row_number() OVER (
           PARTITION BY fetched_at, package_id
           ORDER BY updated_at DESC NULLS LAST, downloads DESC NULLS LAST, page, position) = 1 AS is_best
FROM (SELECT *,
             CASE WHEN regexp_matches(lower(concat(name, ' ', description)),
                                      'crypto|wallet|bitcoin|ethereum|seed|mnemonic|private')
                  THEN 'CRYPTO_KEYWORDS' END AS refresh_crypto,
             CASE WHEN lower(name) LIKE '%eth%' THEN 'CRYPTO_KEYWORDS' ELSE refresh_crypto END AS crypto,
             CASE WHEN coalesce(length(description), 0) < 30 THEN 'SHORT_DESCRIPTION' END AS short,
             CASE WHEN NOT is_verified AND downloads > 3000 THEN 'UNVERIFIED_HIGH_DOWNLOADS' END AS unverified,
             CASE WHEN downloads > 500 AND DATE '2024-01-31' - created_at::DATE < 14
                  THEN 'NEW_WITH_HIGH_DOWNLOADS' END AS new_now,
             CASE WHEN downloads > 500 AND fetched_at::DATE - created_at::DATE < 14
                  THEN 'NEW_WITH_HIGH_DOWNLOADS' END AS new_then,
             CASE WHEN source_flagged THEN 'SOURCE_FLAGGED' END AS warned
      FROM package_records)

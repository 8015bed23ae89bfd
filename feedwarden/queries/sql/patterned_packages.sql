-- The records of the newest snapshot with their flags under the portable rules.
SELECT *, list_filter([
    CASE WHEN regexp_matches(lower(concat(name, chr(10), description)),
                             'crypto|wallet|bitcoin|ethereum|seed|mnemonic|private[^\n\r]?key')
         THEN 'CRYPTO_KEYWORDS' END,
    CASE WHEN regexp_matches(lower(description), 'test|example|placeholder|todo|lorem ipsum')
           OR length(description) < 20 THEN 'SUSPICIOUS_DESCRIPTION' END,
    CASE WHEN downloads > 1000 AND DATE '2024-01-31' - created_at::DATE < 7 THEN 'RAPID_DOWNLOADS' END
], lambda f: f IS NOT NULL) AS pattern_flags
FROM flagged_package_records WHERE is_newest

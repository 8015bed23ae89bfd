"""DuckDB reference SQL for two of the corpus queries. Tests compare the query results against it."""

TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, position, line, trim(line, ' ' || chr(9) || chr(13)) AS trimmed
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS own(line, position)
), pages AS (
    SELECT row_number() OVER (ORDER BY source, text) AS page, source, text,
           count(*) OVER (PARTITION BY source) AS site_pages
    FROM (SELECT DISTINCT source, text FROM documents)
), held AS (
    SELECT page, trimmed
    FROM (SELECT DISTINCT page, source, site_pages, trim(line, ' ' || chr(9) || chr(13)) AS trimmed
          FROM pages, unnest(string_split(text, chr(10))) AS own(line))
    WHERE trimmed <> ''
    WINDOW holders AS (PARTITION BY source, trimmed)
    QUALIFY count(*) OVER holders >= 5 AND count(*) OVER holders / site_pages > 0.02
), shingles AS (
    SELECT page, source, unnest(list_distinct(
        [coalesce(array_to_string(words[i : i + 4], ' '), '') FOR i IN range(1, greatest(len(words) - 4, 1) + 1)]
    )) AS shingle
    FROM (SELECT page, source, regexp_extract_all(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+') AS words
          FROM pages WHERE page IN (SELECT page FROM held))
), near_copies AS (
    SELECT page, list_sort(list(texts))[count(*) // 5 + 1] AS copies
    FROM (SELECT page, count(*) OVER (PARTITION BY source, shingle) AS texts FROM shingles)
    GROUP BY page
), weighed AS (
    SELECT page, source, 1 / coalesce(copies, 1) AS weight,
           round(sum(1 / coalesce(copies, 1)) OVER (PARTITION BY source), 6) AS site_weight
    FROM pages LEFT JOIN near_copies USING (page)
), boilerplate AS (
    SELECT source, trimmed
    FROM held JOIN weighed USING (page)
    GROUP BY source, trimmed
    HAVING round(sum(weight), 6) >= 5 AND round(sum(weight), 6) / max(site_weight) > 0.02
)
SELECT d.doc_id, d.source, count(l.line) AS n_lines, count(b.trimmed) AS n_lines_removed,
       CASE WHEN count(l.line) > 0
            THEN coalesce(string_agg(l.line, chr(10) ORDER BY l.position) FILTER (b.trimmed IS NULL), '') END AS text
FROM documents AS d
LEFT JOIN lines AS l USING (doc_id)
LEFT JOIN boilerplate AS b ON b.source IS NOT DISTINCT FROM d.source AND b.trimmed = l.trimmed
GROUP BY d.doc_id, d.source
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), item_windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size, array_to_string(words[start : start + 12], ' ') AS spelled
    FROM texts, unnest(range(1, greatest(len(words) - 12, 1) + 1)) AS own(start)
    WHERE is_item AND len(words) > 0
), document_windows AS (
    SELECT id, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS spelled
    FROM texts, (SELECT DISTINCT size FROM item_windows)
    WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT position) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT id, item_id, unnest(range(start, start + size)) AS position
          FROM document_windows JOIN item_windows USING (spelled))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
"""

"""DuckDB SQL that states the results of the corpus queries, where SQL can. The tests compare the two."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), items AS (
    SELECT id, words, least(len(words), 10) AS size FROM worded WHERE side = 'item' AND len(words) > 0
), windows AS (
    SELECT id AS item_id,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM items
), occurrences AS (
    SELECT id AS doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM worded, (SELECT DISTINCT size FROM items)
    WHERE side = 'document'
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
          FROM occurrences JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits ON doc_id = id
WHERE side = 'document'
"""

TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
    )
), marked AS (
    SELECT *, trimmed IN (
        SELECT trimmed FROM lines WHERE trimmed != '' GROUP BY trimmed HAVING count(DISTINCT source) >= 10
    ) AS shared
    FROM lines
), cleaned AS (
    SELECT doc_id, count(*) FILTER (shared) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT shared), '') AS text
    FROM marked GROUP BY doc_id
)
SELECT doc_id, coalesce(n_removed, 0) AS n_removed, cleaned.text FROM documents LEFT JOIN cleaned USING (doc_id)
"""

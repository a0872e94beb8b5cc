WITH texts AS (
    SELECT
        is_item,
        id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
        AS both_tables (is_item, id, text)
),
sizes AS (SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0),
windows AS (
    SELECT
        is_item,
        id,
        size,
        unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS content
    FROM texts, sizes
    WHERE NOT is_item OR size = least(len(words), 10)
),
hits AS (
    SELECT place.id, item.id AS item_id, unnest(range(place.start, place.start + place.size)) AS word
    FROM windows AS place JOIN windows AS item USING (content)
    WHERE item.is_item AND NOT place.is_item
),
totals AS (
    SELECT id, count(DISTINCT word) AS hit_words, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM hits
    GROUP BY id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(hit_words, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN totals USING (id)
WHERE NOT is_item

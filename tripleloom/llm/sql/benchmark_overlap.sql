WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), items AS (
    SELECT item_id, words, least(len(words), 10) AS size
    FROM worded WHERE item_id IS NOT NULL AND len(words) > 0
), windows AS (
    SELECT item_id, size, array_to_string(words[place : place + size - 1], ' ') AS passage
    FROM items, unnest(range(1, len(words) - size + 2)) AS places(place)
), passages AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[i : i + size - 1], ' ')
                FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM worded, (SELECT DISTINCT size FROM items) WHERE item_id IS NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
    FROM passages JOIN windows USING (size, passage)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded WHERE item_id IS NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words

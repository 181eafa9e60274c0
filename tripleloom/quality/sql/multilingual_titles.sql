WITH resolved AS (
    SELECT subject AS uri, lower(lang) AS lang, array_to_string(list_transform(
        regexp_extract_all(object, '[^\\]+|\\[tbnrf"''\\]|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\'),
        lambda piece: CASE
            WHEN piece[1] <> '\' OR length(piece) = 1 THEN piece
            WHEN length(piece) = 2
                THEN translate(piece[2], 'tbnrf', chr(9) || chr(8) || chr(10) || chr(13) || chr(12))
            WHEN ('0x' || piece[3:])::BIGINT BETWEEN 55296 AND 57343 THEN piece
            WHEN ('0x' || piece[3:])::BIGINT > 1114111 THEN piece
            ELSE chr(('0x' || piece[3:])::INT)
        END
    ), '') AS title
    FROM parse_triples
    WHERE dump = 'dump_labels' AND predicate = 'http://vocab.example/rdfs#label'
        AND lang IS NOT NULL AND object <> '' AND subject IN (SELECT uri FROM pages_joined)
)
SELECT uri, lang, min(title) AS title, count(DISTINCT title) AS variants
FROM resolved
GROUP BY uri, lang

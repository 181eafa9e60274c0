WITH english AS (
    SELECT subject AS uri, replace(object, '+', ' ') AS encoded
    FROM parse_triples
    WHERE dump = 'dump_labels' AND predicate = 'http://vocab.example/rdfs#label' AND lang = 'en'
        AND NOT starts_with(subject, 'http://kb.example/resource/File:')
)
SELECT uri, regexp_replace({percent_decoded}, '[\t\r\n]', ' ', 'g') AS title
FROM english
WHERE title <> ''

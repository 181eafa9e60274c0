WITH named AS (
    SELECT *, translate(regexp_extract(uri, '[/#]([^/#]*)$', 1), '_+', '  ') AS encoded
    FROM node_index
    WHERE label = 'Ontology'
)
SELECT id, label, uri, coalesce(regexp_replace({percent_decoded}, '[\t\r\n]', ' ', 'g'), '') AS title
FROM named

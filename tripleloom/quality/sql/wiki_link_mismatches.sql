WITH inverse AS (
    SELECT subject AS uri, object AS wiki_url
    FROM parse_triples
    WHERE dump = 'dump_wiki' AND object_kind = 'iri'
        AND predicate = 'http://vocab.example/foaf/isPrimaryTopicOf'
        AND NOT starts_with(subject, 'http://kb.example/resource/File:')
        AND NOT starts_with(object, 'http://kb.example/resource/File:')
)
SELECT *, uri IN (SELECT uri FROM pages_joined) AS is_page
FROM (
    SELECT *, 'forward' AS stated FROM (FROM wiki_links EXCEPT FROM inverse)
    UNION ALL SELECT *, 'inverse' FROM (FROM inverse EXCEPT FROM wiki_links)
)

SELECT
    subject AS uri,
    object AS raw_text,
    lang,
    CASE
        WHEN object_kind = 'iri' THEN 'not_literal'
        WHEN starts_with(subject, 'http://kb.example/resource/File:') THEN 'file'
        WHEN lang IS NULL OR lang <> 'en' THEN 'language'
        WHEN NOT regexp_full_match(object, '([^%]|%[0-9A-Fa-f]{2})*') THEN 'undecodable'
        WHEN object = '' THEN 'empty'
    END AS reason,
    subject IN (SELECT uri FROM pages_joined) AS is_page
FROM parse_triples
WHERE dump = 'dump_labels' AND predicate = 'http://vocab.example/rdfs#label' AND reason IS NOT NULL

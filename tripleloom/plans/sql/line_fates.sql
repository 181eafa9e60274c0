WITH with_fate AS (
    SELECT dump, CASE
        WHEN regexp_matches(value, '^[ \t]*(#|$)') THEN 'skipped'
        WHEN t.subject = '' THEN 'malformed'
        WHEN NOT list_contains(CASE dump
            WHEN 'dump_wiki' THEN ['http://vocab.example/foaf/primaryTopic']
            WHEN 'dump_labels' THEN ['http://vocab.example/rdfs#label']
            WHEN 'dump_links' THEN ['http://kb.example/ontology/wikiPageWikiLink']
            WHEN 'dump_types' THEN ['http://vocab.example/rdf#type']
            ELSE ['http://vocab.example/terms/subject', 'http://vocab.example/skos#broader']
        END, t.predicate) THEN 'other_predicate'
        WHEN (t.iri <> '') = (dump = 'dump_labels') THEN 'wrong_object'
        WHEN dump IN ('dump_wiki', 'dump_labels', 'dump_links')
            AND contains(' ' || t.subject || ' ' || t.iri, ' http://kb.example/resource/File:')
            THEN 'excluded'
        WHEN dump = 'dump_links'
            AND contains(' ' || t.subject || ' ' || t.iri, ' http://kb.example/resource/Category:')
            THEN 'excluded'
        WHEN dump = 'dump_labels'
            AND NOT (t.lang = 'en' AND regexp_full_match(t.text, '([^%]|%[0-9A-Fa-f]{2})+'))
            THEN 'no_title'
        WHEN dump IN ('dump_wiki', 'dump_labels') THEN 'used'
    END AS fate
    FROM (SELECT *, {triple_terms} AS t FROM dump_lines)
    UNION ALL
    SELECT dump, if(start_id IS NULL OR end_id IS NULL, 'dangling', 'used') FROM stated_relationships
)
SELECT dump, fate, count(*) AS line_count FROM with_fate WHERE fate IS NOT NULL GROUP BY dump, fate

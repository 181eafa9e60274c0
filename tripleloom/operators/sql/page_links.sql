SELECT subject AS start_uri, object AS end_uri
FROM parse_triples
WHERE dump = 'dump_links' AND object_kind = 'iri'
    AND predicate = 'http://kb.example/ontology/wikiPageWikiLink'
    AND NOT regexp_matches(subject, '^http://kb\.example/resource/(File|Category):')
    AND NOT regexp_matches(object, '^http://kb\.example/resource/(File|Category):')

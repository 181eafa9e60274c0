SELECT object AS start_uri, subject AS end_uri
FROM parse_triples
WHERE dump = 'dump_broader' AND object_kind = 'iri'
    AND predicate IN ('http://vocab.example/terms/subject', 'http://vocab.example/skos#broader')

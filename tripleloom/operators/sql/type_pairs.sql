SELECT object AS start_uri, subject AS end_uri
FROM parse_triples
WHERE dump = 'dump_types' AND object_kind = 'iri' AND predicate = 'http://vocab.example/rdf#type'

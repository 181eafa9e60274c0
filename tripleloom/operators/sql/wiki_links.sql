SELECT object AS uri, subject AS wiki_url
FROM parse_triples
WHERE dump = 'dump_wiki' AND object_kind = 'iri'
    AND predicate = 'http://vocab.example/foaf/primaryTopic'
    AND NOT starts_with(subject, 'http://kb.example/resource/File:')
    AND NOT starts_with(object, 'http://kb.example/resource/File:')

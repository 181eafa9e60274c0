SELECT
    l.change_id AS link_change_id,
    p.change_id AS page_change_id,
    source_uri,
    target_uri,
    (epoch_us(p.changed_at) - epoch_us(l.changed_at)) // 1000000 AS wait_seconds
FROM link_changes l JOIN valid_changes p ON p.object = target_uri
WHERE l.op = 'add' AND p.op = 'add' AND p.dump = 'dump_wiki' AND p.object_kind = 'iri'
    AND p.predicate = 'http://vocab.example/foaf/primaryTopic'
    AND NOT starts_with(p.subject, 'http://kb.example/resource/File:')
    AND epoch_us(p.changed_at) - epoch_us(l.changed_at) BETWEEN 0 AND 86400000000

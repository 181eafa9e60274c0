SELECT dump, subject, predicate, object, object_kind, lang, datatype, change_id
FROM triple_events
QUALIFY op = 'add' AND row_number() OVER (
    PARTITION BY dump, subject, predicate, object, object_kind, lang, datatype
    ORDER BY changed_at DESC NULLS LAST, change_id DESC
) = 1

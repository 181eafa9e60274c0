WITH effective AS (
    SELECT * FROM triple_events
    QUALIFY op <> lag(op, 1, 'remove') OVER (
        PARTITION BY dump, subject, predicate, object, object_kind, lang, datatype
        ORDER BY changed_at NULLS FIRST, change_id
    )
)
SELECT
    dump, subject, predicate, object, object_kind, lang, datatype,
    change_id AS opened_by,
    changed_at AS valid_from,
    lead(change_id) OVER in_order AS closed_by,
    lead(changed_at) OVER in_order AS valid_to
FROM effective
WINDOW in_order AS (
    PARTITION BY dump, subject, predicate, object, object_kind, lang, datatype
    ORDER BY changed_at NULLS FIRST, change_id
)
QUALIFY op = 'add'

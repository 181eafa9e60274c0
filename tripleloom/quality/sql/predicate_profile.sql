SELECT
    dump, predicate, object_kind,
    count(*) AS triples,
    count(DISTINCT subject) AS subjects,
    count(DISTINCT object) AS objects,
    first(object ORDER BY uses DESC, object) AS top_object,
    max(uses) AS top_object_triples
FROM (
    SELECT *, count(*) OVER (PARTITION BY dump, predicate, object_kind, object) AS uses
    FROM parse_triples
)
GROUP BY dump, predicate, object_kind

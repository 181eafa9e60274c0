SELECT DISTINCT
    change_id, changed_at, late, op, dump,
    t.subject,
    t.predicate,
    if(t.iri <> '', t.iri, t.text) AS object,
    if(t.iri <> '', 'iri', 'literal') AS object_kind,
    nullif(t.lang, '') AS lang,
    nullif(t.datatype, '') AS datatype
FROM (SELECT *, {triple_terms} AS t FROM change_feed) JOIN change_statuses USING (change_id)
WHERE status = 'valid'

-- Every node as its written row reads back, with the relationships that start and end at it.
SELECT
    label, uri, id, nullif(title, '') AS title, wiki_url,
    (SELECT count(*) FROM relationships WHERE start_id = id) AS out_rels,
    (SELECT count(*) FROM relationships WHERE end_id = id) AS in_rels
FROM (
    SELECT * FROM page_nodes
    UNION ALL BY NAME SELECT * FROM category_nodes
    UNION ALL BY NAME SELECT * FROM ontology_nodes
)

WITH RECURSIVE below (id) AS (
    SELECT id FROM category_nodes WHERE uri = 'http://kb.example/resource/Category:Lives'
    UNION SELECT end_id FROM below JOIN category_rels ON start_id = id
), chosen AS (
    SELECT id FROM below UNION SELECT start_id FROM below JOIN ontology_rels ON end_id = id
), kept AS (
    SELECT * FROM relationships WHERE start_id IN (FROM chosen) AND end_id IN (FROM chosen)
)
SELECT
    label, uri, id,
    (SELECT count(*) FROM kept WHERE start_id = id) AS out_rels,
    (SELECT count(*) FROM kept WHERE end_id = id) AS in_rels
FROM node_index JOIN chosen USING (id)

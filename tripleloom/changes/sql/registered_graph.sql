SELECT
    label, uri, r.id,
    (SELECT count(*) FROM relationships WHERE start_id = n.id) AS out_rels,
    (SELECT count(*) FROM relationships WHERE end_id = n.id) AS in_rels
FROM registered_nodes r JOIN node_index n USING (label, uri)

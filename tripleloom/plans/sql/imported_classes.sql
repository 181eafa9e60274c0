SELECT uri, id, title, count(end_id) AS rel_count, count(DISTINCT end_id) AS page_count
FROM ontology_nodes LEFT JOIN ontology_rels ON start_id = id
GROUP BY uri, id, title

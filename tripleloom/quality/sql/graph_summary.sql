WITH kinds (start_label, type, end_label) AS (
    VALUES
        ('Page', 'HAS_LINK', 'Page'), ('Category', 'HAS_CATEGORY', 'Page'),
        ('Category', 'HAS_CATEGORY', 'Category'), ('Ontology', 'HAS_ONTOLOGY', 'Page')
)
SELECT
    start_label, type, end_label,
    count(start_id) AS rel_count,
    count(DISTINCT start_id || ' ' || end_id) AS distinct_rels,
    count(*) FILTER (start_id = end_id) AS self_loops,
    (SELECT count(*) FROM node_index WHERE label = start_label) AS start_nodes,
    (SELECT count(*) FROM node_index WHERE label = end_label) AS end_nodes,
    count(DISTINCT start_id) AS starts_used,
    count(DISTINCT end_id) AS ends_used
FROM kinds LEFT JOIN relationships USING (start_label, type, end_label)
GROUP BY start_label, type, end_label

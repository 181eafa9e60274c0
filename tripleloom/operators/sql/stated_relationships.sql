-- Every stated relationship with the ids of its ends, which are null where an end is no node.
WITH stated (dump, start_label, type, end_label, start_uri, end_uri) AS (
    SELECT 'dump_links', 'Page', 'HAS_LINK', 'Page', * FROM page_links
    UNION ALL SELECT 'dump_categories', 'Category', 'HAS_CATEGORY', 'Page', * FROM category_pairs
    UNION ALL SELECT 'dump_broader', 'Category', 'HAS_CATEGORY', 'Category', * FROM broader_pairs
    UNION ALL SELECT 'dump_types', 'Ontology', 'HAS_ONTOLOGY', 'Page', * FROM type_pairs
)
SELECT stated.*, s.id AS start_id, e.id AS end_id
FROM stated
LEFT JOIN node_index s ON s.label = start_label AND s.uri = start_uri
LEFT JOIN node_index e ON e.label = end_label AND e.uri = end_uri

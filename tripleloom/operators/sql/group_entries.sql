SELECT 'Category' AS label, start_uri AS uri, end_uri AS member FROM category_pairs
UNION ALL SELECT 'Ontology', start_uri, end_uri FROM type_pairs

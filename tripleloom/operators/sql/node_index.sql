SELECT label, uri, row_number() OVER (ORDER BY place, uri) - 1 AS id
FROM (
    SELECT 1 AS place, 'Page' AS label, uri FROM pages_joined
    UNION SELECT 2, 'Category', start_uri FROM category_pairs
    UNION SELECT 3, 'Ontology', start_uri FROM type_pairs
)

SELECT
    p.uri,
    count(class) OVER (PARTITION BY p.uri) AS class_count,
    class AS class_uri,
    o.title AS class_title,
    class_size
FROM page_nodes p
LEFT JOIN typings ON page = p.uri
LEFT JOIN class_sizes USING (class)
LEFT JOIN ontology_nodes o ON o.uri = class
QUALIFY row_number() OVER (PARTITION BY p.uri ORDER BY class_size, class) = 1

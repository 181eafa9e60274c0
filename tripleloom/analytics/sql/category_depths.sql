WITH RECURSIVE forest (uri, depth, path) USING KEY (uri) AS (
    SELECT uri, 0, [uri] FROM category_nodes
    WHERE uri NOT IN (SELECT child FROM subcategories WHERE child <> parent)
    UNION ALL
    SELECT child, min(f.depth) + 1, list_append(arg_min(f.path, parent), child)
    FROM forest f
    JOIN subcategories ON parent = f.uri
    ANTI JOIN recurring.forest known ON known.uri = child
    GROUP BY child
)
SELECT uri, depth, path[-2] AS parent_uri, path[1] AS root_uri, path
FROM category_nodes LEFT JOIN forest USING (uri)

WITH registered AS (
    SELECT label, uri, min(node_id) AS registry_id
    FROM node_registry
    WHERE uri IS NOT NULL AND label IN ('Page', 'Category', 'Ontology')
    GROUP BY label, uri
)
SELECT
    label,
    uri,
    CASE WHEN registry_id IS NULL THEN 'new' WHEN n.id IS NULL THEN 'retired' ELSE 'kept' END AS status,
    registry_id,
    coalesce(
        registry_id,
        (SELECT greatest(max(node_id), -1) FROM node_registry)
            + row_number() OVER (PARTITION BY registry_id ORDER BY label, uri)
    ) AS id
FROM registered FULL JOIN node_index n USING (label, uri)

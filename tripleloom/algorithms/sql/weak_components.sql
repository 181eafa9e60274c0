WITH RECURSIVE smallest (uri, component_uri) USING KEY (uri) AS (
    SELECT uri, uri FROM page_nodes
    UNION ALL
    SELECT dst, min(s.component_uri)
    FROM smallest s
    JOIN neighbour_pairs ON src = s.uri
    JOIN recurring.smallest known ON known.uri = dst AND s.component_uri < known.component_uri
    GROUP BY dst
)
SELECT *, count(*) OVER (PARTITION BY component_uri) AS component_size FROM smallest

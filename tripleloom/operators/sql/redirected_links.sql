SELECT
    s.id AS start_id, e.id AS end_id, 'HAS_LINK' AS type, l.start_uri, e.uri AS end_uri,
    l.end_uri AS stated_uri, coalesce(r.hops, 0) AS hops,
    CASE
        WHEN r.uri IS NULL THEN 'direct'
        WHEN r.uri IN (SELECT uri FROM page_nodes) THEN 'moved'
        ELSE 'recovered'
    END AS outcome
FROM page_links l
LEFT JOIN redirect_targets r ON r.uri = l.end_uri AND r.status = 'resolved'
JOIN page_nodes s ON s.uri = l.start_uri
JOIN page_nodes e ON e.uri = coalesce(r.final_uri, l.end_uri)

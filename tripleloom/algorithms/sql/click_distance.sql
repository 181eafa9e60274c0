WITH RECURSIVE found (uri, distance, via_uri) USING KEY (uri) AS (
    (SELECT uri, 0, NULL::VARCHAR FROM page_degrees ORDER BY in_links DESC, uri LIMIT 1)
    UNION ALL
    SELECT dst, min(f.distance) + 1, min(src)
    FROM found f JOIN links ON src = f.uri ANTI JOIN recurring.found known ON known.uri = dst
    GROUP BY dst
)
SELECT uri, distance, via_uri FROM page_nodes LEFT JOIN found USING (uri)

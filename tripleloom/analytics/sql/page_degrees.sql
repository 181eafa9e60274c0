WITH counted AS (
    SELECT
        uri,
        (SELECT count(*) FROM links WHERE src = uri) AS out_links,
        (SELECT count(*) FROM links WHERE dst = uri) AS in_links,
        (SELECT count(*) FROM links a JOIN links b ON a.src = b.dst AND a.dst = b.src WHERE a.src = uri)
            AS mutual_links
    FROM page_nodes
)
SELECT *, CASE
    WHEN out_links = 0 AND in_links = 0 THEN 'isolated'
    WHEN in_links = 0 THEN 'orphan'
    WHEN out_links = 0 THEN 'dead_end'
    ELSE 'linked'
END AS role
FROM counted

WITH classed AS (
    SELECT uri, coalesce(class, 'no class') AS class FROM page_nodes LEFT JOIN typings ON page = uri
), outgoing AS (
    SELECT class, count(*) AS total FROM links JOIN classed ON uri = src GROUP BY class
)
SELECT a.class AS from_class, b.class AS to_class, count(*) AS link_count, count(*) / total AS share
FROM links
JOIN classed a ON a.uri = src
JOIN classed b ON b.uri = dst
JOIN outgoing ON outgoing.class = a.class
GROUP BY a.class, b.class, total

WITH RECURSIVE size AS (
    SELECT count(*) AS n FROM page_nodes
), ranks (step, uri, out_links, score) AS (
    SELECT 0, uri, out_links, 1 / (SELECT n FROM size) FROM page_degrees
    UNION ALL
    SELECT
        step + 1, uri, out_links,
        0.15 / (SELECT n FROM size) + 0.85 * (
            coalesce(received, 0) + sum(if(out_links = 0, score, 0)) OVER () / (SELECT n FROM size)
        )
    FROM ranks
    LEFT JOIN (
        SELECT dst, sum(score / out_links) AS received FROM ranks JOIN links ON src = uri GROUP BY dst
    ) ON dst = uri
    WHERE step < 20
)
SELECT uri, score FROM ranks WHERE step = 20

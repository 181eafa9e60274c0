WITH found AS (
    SELECT unnest([a.src, a.dst, b.dst]) AS corner
    FROM neighbour_pairs a
    JOIN neighbour_pairs b ON b.src = a.dst AND b.dst > b.src
    JOIN neighbour_pairs c ON c.src = a.src AND c.dst = b.dst
    WHERE a.src < a.dst
), counted AS (
    SELECT
        uri,
        (SELECT count(*) FROM neighbour_pairs WHERE src = uri) AS neighbours,
        (SELECT count(*) FROM found WHERE corner = uri) AS triangles
    FROM page_nodes
)
SELECT *, if(neighbours < 2, 0, triangles / (neighbours * (neighbours - 1) / 2)) AS clustering
FROM counted

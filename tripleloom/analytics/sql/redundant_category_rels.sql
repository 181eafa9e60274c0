-- Of the categories between an edge's ends, this names the smallest in a group right above its end.
WITH grouped AS (
    SELECT c.uri, least(c.uri, min(down.uri)) AS leader
    FROM category_nodes c
    LEFT JOIN (
        SELECT uri, ancestor_uri FROM category_closure
        INTERSECT SELECT ancestor_uri, uri FROM category_closure
    ) down ON down.ancestor_uri = c.uri
    GROUP BY c.uri
), edge AS (
    SELECT start_uri, end_uri, end_label, count(*) AS copies, s.leader AS upper,
        if(end_label = 'Page', end_uri, e.leader) AS lower
    FROM category_rels JOIN grouped s ON s.uri = start_uri LEFT JOIN grouped e ON e.uri = end_uri
    GROUP BY ALL
)
SELECT e.start_uri, e.end_uri, e.end_label, e.copies, min(other.upper) AS via_uri
FROM edge e
JOIN edge other
    ON other.lower = e.lower AND other.end_label = e.end_label AND other.upper <> e.upper
JOIN category_closure ON ancestor_uri = e.start_uri AND uri = other.upper
WHERE e.end_label = 'Page' OR other.upper <> e.lower
GROUP BY ALL

-- All pairs that a path of one or more edges joins; a category on a cycle is paired with itself.
WITH RECURSIVE paths (ancestor_uri, uri, distance) USING KEY (ancestor_uri, uri) AS (
    SELECT parent, child, 1 FROM subcategories
    UNION ALL
    SELECT DISTINCT p.ancestor_uri, child, p.distance + 1
    FROM paths p
    JOIN subcategories ON parent = p.uri
    ANTI JOIN recurring.paths known ON known.ancestor_uri = p.ancestor_uri AND known.uri = child
)
SELECT uri, ancestor_uri, distance FROM paths

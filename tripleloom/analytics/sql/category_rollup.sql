WITH covered AS (
    SELECT category AS holder, page FROM memberships
    UNION SELECT ancestor_uri, page FROM category_ancestors JOIN memberships ON category = uri
)
SELECT
    uri,
    (SELECT count(*) FROM category_ancestors WHERE ancestor_uri = c.uri) AS descendants,
    (SELECT count(*) FROM memberships WHERE category = c.uri) AS direct_pages,
    (SELECT count(*) FROM covered WHERE holder = c.uri) AS total_pages
FROM category_nodes c

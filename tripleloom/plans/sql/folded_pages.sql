WITH alias AS (
    SELECT uri AS name, final_uri FROM redirect_targets WHERE status = 'resolved'
), page AS (
    SELECT uri, row_number() OVER (ORDER BY uri) - 1 AS id, title
    FROM pages_joined ANTI JOIN alias ON name = uri
), meaning AS (
    SELECT name, final_uri FROM alias UNION ALL SELECT uri, uri FROM page
), link AS (
    SELECT s.final_uri AS source, e.final_uri AS target
    FROM page_links JOIN meaning s ON s.name = start_uri JOIN meaning e ON e.name = end_uri
    WHERE s.final_uri <> e.final_uri OR start_uri = end_uri
)
SELECT
    uri, id, title,
    (SELECT count(*) FROM alias WHERE final_uri = uri) AS aliases,
    (SELECT count(*) FROM link WHERE source = uri) AS out_rels,
    (SELECT count(*) FROM link WHERE target = uri) AS in_rels,
    (SELECT count(*) FROM category_pairs JOIN meaning ON name = end_uri WHERE final_uri = uri)
        AS from_categories,
    (SELECT count(*) FROM type_pairs JOIN meaning ON name = end_uri WHERE final_uri = uri)
        AS from_classes
FROM page

SELECT
    category AS category_uri,
    row_number() OVER (PARTITION BY category ORDER BY in_links DESC, page)::INT AS position,
    page AS page_uri,
    title,
    in_links
FROM page_nodes JOIN page_degrees USING (uri) JOIN memberships ON page = uri
QUALIFY position <= 3

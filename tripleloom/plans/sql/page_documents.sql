SELECT
    uri, title, wiki_url,
    coalesce((SELECT list(category ORDER BY category) FROM memberships WHERE page = uri), [])
        AS categories,
    coalesce((SELECT list(class ORDER BY class) FROM typings WHERE page = uri), []) AS classes,
    coalesce((SELECT list(dst ORDER BY dst) FROM links WHERE src = uri), []) AS links_to,
    (SELECT count(*) FROM links WHERE dst = uri) AS in_links
FROM page_nodes

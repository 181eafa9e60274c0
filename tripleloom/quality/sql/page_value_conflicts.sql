SELECT kind, item, list(choice ORDER BY choice) AS choices, count(*) AS choice_count
FROM (
    SELECT 'title' AS kind, uri AS item, title AS choice FROM page_names
    UNION SELECT 'wiki_url', uri, wiki_url FROM wiki_links
    UNION SELECT 'shared_url', wiki_url, uri FROM wiki_links
)
GROUP BY kind, item
HAVING count(*) > 1

SELECT uri, wiki_url, title
FROM (SELECT uri, min(wiki_url) AS wiki_url FROM wiki_links GROUP BY uri)
FULL JOIN (SELECT uri, min(title) AS title FROM page_names GROUP BY uri) USING (uri)

SELECT uri, id, label, wiki_url, title
FROM node_index JOIN pages_joined USING (uri)
WHERE label = 'Page'

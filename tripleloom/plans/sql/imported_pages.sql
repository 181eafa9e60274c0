SELECT
    uri, id, wiki_url, title,
    (SELECT count(*) FROM page_rels WHERE start_id = id) AS out_rels,
    (SELECT count(*) FROM page_rels WHERE end_id = id) AS in_rels
FROM page_nodes

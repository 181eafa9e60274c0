SELECT
    uri, id, title,
    (SELECT count(*) FROM category_rels WHERE start_id = id AND end_label = 'Page') AS to_pages,
    (SELECT count(*) FROM category_rels WHERE start_id = id AND end_label <> 'Page') AS to_categories,
    (SELECT count(*) FROM category_rels WHERE end_id = id) AS from_categories
FROM category_nodes

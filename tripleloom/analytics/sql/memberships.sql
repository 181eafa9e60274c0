SELECT DISTINCT start_uri AS category, end_uri AS page FROM category_rels WHERE end_label = 'Page'

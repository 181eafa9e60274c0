SELECT DISTINCT start_uri AS parent, end_uri AS child FROM category_rels WHERE end_label = 'Category'

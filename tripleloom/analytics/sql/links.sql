SELECT DISTINCT start_uri AS src, end_uri AS dst FROM page_rels WHERE start_uri <> end_uri

SELECT * FROM category_closure WHERE uri <> ancestor_uri

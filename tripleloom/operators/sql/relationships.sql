SELECT * FROM stated_relationships WHERE start_id IS NOT NULL AND end_id IS NOT NULL

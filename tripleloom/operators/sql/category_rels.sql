SELECT start_id, end_id, type, start_uri, end_uri, end_label
FROM relationships
WHERE type = 'HAS_CATEGORY'

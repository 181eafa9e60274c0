SELECT start_id, end_id, type, start_uri, end_uri FROM relationships WHERE type = 'HAS_ONTOLOGY'

SELECT DISTINCT start_uri AS class, end_uri AS page FROM ontology_rels

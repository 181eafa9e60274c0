-- The release's triples as additions without a time, and the valid changes.
SELECT DISTINCT *, 'add' AS op FROM parse_triples
UNION ALL BY NAME SELECT * EXCLUDE (late) FROM valid_changes

SELECT
    dump, start_uri, end_uri,
    CASE WHEN start_id IS NOT NULL THEN 'end' WHEN end_id IS NOT NULL THEN 'start' ELSE 'both' END
        AS missing,
    count(*) AS copies
FROM stated_relationships
WHERE start_id IS NULL OR end_id IS NULL
GROUP BY ALL

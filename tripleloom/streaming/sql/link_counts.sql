WITH events AS (
    SELECT start_uri AS source_uri, end_uri AS target_uri, 'add' AS op FROM page_links
    UNION ALL BY NAME SELECT * FROM link_changes
), decided AS (
    SELECT
        target_uri,
        bool_or(change_id IS NULL) AS released,
        first(op ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 'add' AS present
    FROM events
    GROUP BY source_uri, target_uri
)
SELECT target_uri, count(*) FILTER (released) AS links_before, count(*) FILTER (present) AS links_now
FROM decided
GROUP BY target_uri

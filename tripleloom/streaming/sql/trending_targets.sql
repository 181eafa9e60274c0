WITH windowed AS (
    SELECT
        to_timestamp((floor(epoch(changed_at) / 21600) - unnest([0, 1, 2, 3])) * 21600) AS window_start,
        target_uri
    FROM link_changes
    WHERE op = 'add'
)
SELECT
    window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, target_uri)::INT AS position,
    target_uri,
    count(*) AS adds
FROM windowed
GROUP BY window_start, target_uri
QUALIFY position <= 10

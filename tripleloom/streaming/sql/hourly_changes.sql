SELECT
    to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS window_start,
    dump,
    count(*) FILTER (op = 'add') AS adds,
    count(*) FILTER (op = 'remove') AS removes,
    count(*) FILTER (late) AS late_changes
FROM valid_changes
GROUP BY window_start, dump

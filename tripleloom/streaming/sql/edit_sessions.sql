WITH paused AS (
    SELECT *, epoch_us(changed_at) - lag(epoch_us(changed_at)) OVER (
        PARTITION BY subject ORDER BY changed_at
    ) > 1800000000 AS after_pause
    FROM valid_changes
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY subject ORDER BY changed_at) AS session
    FROM paused
)
SELECT
    subject,
    min(changed_at) AS session_start,
    max(changed_at) AS session_end,
    count(*) FILTER (op = 'add') AS adds,
    count(*) FILTER (op = 'remove') AS removes
FROM numbered
GROUP BY subject, session

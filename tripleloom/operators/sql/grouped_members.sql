WITH placed AS (
    SELECT
        *,
        (row_number() OVER (PARTITION BY label, uri ORDER BY member) - 1) // 1000 AS block_no,
        count(*) OVER (PARTITION BY label, uri) AS group_size
    FROM group_entries
)
SELECT label, uri, block_no, list(member ORDER BY member) AS members, group_size
FROM placed
GROUP BY label, uri, block_no, group_size

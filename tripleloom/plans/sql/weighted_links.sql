WITH weighted AS (
    SELECT start_uri, end_uri, start_id, end_id, count(*) AS weight FROM page_rels GROUP BY ALL
)
SELECT w.*, coalesce(back.weight, 0) AS back_weight
FROM weighted w LEFT JOIN weighted back ON back.start_id = w.end_id AND back.end_id = w.start_id

WITH topic AS (
    SELECT child AS topic_uri FROM subcategories
    WHERE parent = 'http://kb.example/resource/Category:Main_topics' AND child <> parent
), reach AS (
    SELECT page AS uri, topic_uri, min(steps) + 1 AS distance
    FROM (
        SELECT topic_uri, topic_uri AS category, 0 AS steps FROM topic
        UNION ALL
        SELECT topic_uri, uri, distance FROM topic JOIN category_closure ON ancestor_uri = topic_uri
    ) JOIN memberships USING (category)
    GROUP BY page, topic_uri
)
SELECT
    uri, min(topic_uri) FILTER (is_nearest) AS topic_uri, min(distance) AS distance,
    count(*) FILTER (is_nearest) AS nearest_topics, count(distance) AS topics
FROM pages_joined
LEFT JOIN (
    SELECT *, distance = min(distance) OVER (PARTITION BY uri) AS is_nearest FROM reach
) USING (uri)
GROUP BY uri

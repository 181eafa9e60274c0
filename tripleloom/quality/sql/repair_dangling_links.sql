WITH targets AS (
    SELECT end_uri AS target_uri, sum(copies)::BIGINT AS link_count
    FROM dangling_edges
    WHERE dump = 'dump_links' AND missing = 'end'
    GROUP BY end_uri
), local_names AS (
    SELECT uri, is_page, regexp_extract(uri, '^http://kb\.example/resource/([^#]*)', 1) AS encoded
    FROM (SELECT uri, true AS is_page FROM pages_joined UNION ALL SELECT target_uri, false FROM targets)
    WHERE starts_with(uri, 'http://kb.example/resource/')
), loose AS (
    SELECT uri, is_page, translate(
        trim(regexp_replace(coalesce({percent_decoded}, encoded), '[_ ]+', ' ', 'g'), ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'
    ) AS name
    FROM local_names
)
SELECT target_uri, link_count, count(p.uri) AS matches, if(matches = 1, min(p.uri), NULL) AS page_uri
FROM targets
LEFT JOIN loose t ON t.uri = target_uri
LEFT JOIN (FROM loose WHERE is_page) p ON p.name = t.name
GROUP BY target_uri, link_count

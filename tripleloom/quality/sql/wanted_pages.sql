SELECT
    row_number() OVER (ORDER BY count(*) DESC, end_uri)::INT AS position,
    end_uri AS uri,
    count(*) AS linking_pages,
    sum(copies)::BIGINT AS link_count
FROM dangling_edges
WHERE dump = 'dump_links' AND missing = 'end'
GROUP BY end_uri
QUALIFY position <= 1000

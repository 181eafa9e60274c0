SELECT dump, 'triple' AS outcome, count(*) AS row_count, count(DISTINCT t) AS distinct_rows
FROM parse_triples t
GROUP BY dump
UNION ALL SELECT dump, 'quarantined', sum(copies)::BIGINT, count(*) FROM rejected_lines GROUP BY dump

WITH counted AS (
    SELECT
        dump,
        line_count,
        (SELECT coalesce(sum(copies), 0)::BIGINT FROM rejected_lines WHERE dump = s.dump) AS quarantined,
        (SELECT count(*) FROM parse_triples WHERE dump = s.dump) AS triples,
        (SELECT count(DISTINCT t) FROM parse_triples t WHERE dump = s.dump) AS distinct_triples
    FROM scan_counts s
)
SELECT
    dump, line_count, line_count - quarantined - triples AS skipped, quarantined, triples,
    distinct_triples
FROM counted

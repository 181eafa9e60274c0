SELECT
    dump,
    value,
    CASE
        WHEN regexp_matches(value, '^[ \t]*_:') THEN 'blank_node'
        WHEN NOT regexp_matches(value, '\.[ \t]*$') THEN 'no_final_dot'
        ELSE 'bad_terms'
    END AS reason,
    count(*) AS copies
FROM dump_lines
WHERE {triple_terms}.subject = '' AND NOT regexp_matches(value, '^[ \t]*(#|$)')
GROUP BY dump, value

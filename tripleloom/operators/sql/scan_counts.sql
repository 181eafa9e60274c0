SELECT dump, count(value) AS line_count
FROM dump_names LEFT JOIN dump_lines USING (dump)
GROUP BY dump

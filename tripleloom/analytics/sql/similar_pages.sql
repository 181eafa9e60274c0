WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY src) AS size FROM links QUALIFY size >= 5
)
SELECT
    a.src AS uri_a, b.src AS uri_b, count(*) AS shared,
    shared / (a.size + b.size - shared) AS similarity
FROM sized a JOIN sized b ON a.dst = b.dst AND a.src < b.src
GROUP BY a.src, b.src, a.size, b.size
HAVING 5 * shared >= 3 * (a.size + b.size - shared)

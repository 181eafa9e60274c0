WITH sized AS (SELECT *, count(*) OVER (PARTITION BY category) AS size FROM memberships)
SELECT
    a.category AS uri_a, b.category AS uri_b, a.size AS pages_a, b.size AS pages_b,
    count(*) AS shared,
    shared / (a.size + b.size - shared) AS similarity
FROM sized a JOIN sized b ON a.page = b.page AND a.category < b.category
GROUP BY a.category, b.category, a.size, b.size
HAVING shared >= 2 AND 2 * shared >= a.size + b.size - shared

WITH members AS (
    SELECT category, count(typed.page) AS typed_pages, count(*) - typed_pages AS untyped_pages
    FROM memberships m LEFT JOIN (SELECT DISTINCT page FROM typings) typed ON typed.page = m.page
    GROUP BY category
)
SELECT
    category AS category_uri,
    class AS class_uri,
    count(*) AS support,
    support / typed_pages AS confidence,
    confidence / (class_size / (SELECT count(DISTINCT page) FROM typings)) AS lift,
    untyped_pages
FROM memberships JOIN typings USING (page) JOIN members USING (category) JOIN class_sizes USING (class)
GROUP BY category, class, typed_pages, untyped_pages, class_size
HAVING support >= 5 AND 5 * support >= 4 * typed_pages

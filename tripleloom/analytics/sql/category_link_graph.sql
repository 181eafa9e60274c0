SELECT
    a.category AS from_category,
    b.category AS to_category,
    count(*) AS link_count,
    count(DISTINCT src) AS source_pages,
    count(DISTINCT dst) AS target_pages
FROM links JOIN memberships a ON a.page = src JOIN memberships b ON b.page = dst
WHERE a.category <> b.category
GROUP BY a.category, b.category
HAVING count(*) >= 3

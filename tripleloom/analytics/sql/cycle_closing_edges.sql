WITH placed AS (
    SELECT uri, group_uri, (depth IS NULL, coalesce(depth, 0), uri) AS place
    FROM category_cycles JOIN category_depths USING (uri)
)
SELECT parent AS parent_uri, child AS child_uri, p.group_uri
FROM subcategories
JOIN placed p ON p.uri = parent
JOIN placed c ON c.uri = child
WHERE p.group_uri = c.group_uri AND c.place <= p.place

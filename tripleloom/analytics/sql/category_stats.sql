WITH leaving AS (
    SELECT m.category, target.page IS NOT NULL AS stays
    FROM memberships m
    JOIN links ON src = m.page
    LEFT JOIN memberships target ON target.category = m.category AND target.page = dst
), counted AS (
    SELECT
        uri,
        (SELECT count(*) FROM memberships WHERE category = uri) AS pages,
        (SELECT count(*) FROM subcategories WHERE parent = uri AND child <> parent) AS children,
        (SELECT count(*) FROM subcategories WHERE child = uri AND child <> parent) AS parents,
        (SELECT count(*) FROM leaving WHERE category = uri AND stays) AS inner_links,
        (SELECT count(*) FROM leaving WHERE category = uri AND NOT stays) AS outer_links
    FROM category_nodes
)
SELECT *, inner_links / nullif(inner_links + outer_links, 0) AS cohesion FROM counted

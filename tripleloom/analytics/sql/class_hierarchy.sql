WITH implied AS (
    SELECT a.class AS subclass, b.class AS superclass, count(*) AS shared, shared / class_size AS confidence
    FROM typings a
    JOIN typings b ON a.page = b.page AND a.class <> b.class
    JOIN class_sizes s ON s.class = a.class
    GROUP BY a.class, b.class, class_size
    HAVING shared >= 5 AND 100 * shared >= 95 * class_size
)
SELECT i.*, back.shared IS NOT NULL AS equivalent
FROM implied i LEFT JOIN implied back ON back.subclass = i.superclass AND back.superclass = i.subclass

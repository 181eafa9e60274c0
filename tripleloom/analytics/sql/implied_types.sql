SELECT t.page AS uri, superclass AS class_uri, subclass AS implied_by, confidence
FROM typings t
JOIN class_hierarchy ON subclass = t.class
ANTI JOIN typings stated ON stated.page = t.page AND stated.class = superclass
QUALIFY row_number() OVER (PARTITION BY t.page, superclass ORDER BY confidence DESC, subclass) = 1

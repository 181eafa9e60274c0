SELECT 'dump_wiki' AS dump, value FROM dump_wiki
UNION ALL SELECT 'dump_labels', value FROM dump_labels
UNION ALL SELECT 'dump_links', value FROM dump_links
UNION ALL SELECT 'dump_categories', value FROM dump_categories
UNION ALL SELECT 'dump_broader', value FROM dump_broader
UNION ALL SELECT 'dump_types', value FROM dump_types

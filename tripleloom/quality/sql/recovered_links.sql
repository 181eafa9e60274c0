SELECT start_id, p.id AS end_id, type, start_uri, page_uri AS end_uri
FROM stated_relationships s
JOIN repair_dangling_links ON target_uri = s.end_uri
JOIN page_nodes p ON p.uri = page_uri
WHERE type = 'HAS_LINK' AND start_id IS NOT NULL

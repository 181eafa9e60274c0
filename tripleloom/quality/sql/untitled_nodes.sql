SELECT label, uri, if(undecodable, 'undecodable', 'absent') AS reason
FROM (
    SELECT label, uri, uri IN (SELECT uri FROM dropped_labels WHERE reason = 'undecodable') AS undecodable
    FROM page_nodes WHERE title IS NULL
    UNION ALL SELECT label, uri, regexp_matches(uri, 'Category:.') FROM category_nodes WHERE title = ''
    UNION ALL SELECT label, uri, regexp_matches(uri, '[/#][^/#]+$') FROM ontology_nodes WHERE title = ''
)

WITH folders (folder, header) AS (
    VALUES
        ('pagenodes', 'uri,id,l:label,wiki_url,title'), ('pagerels', 'start,end,type'),
        ('categorynodes', 'id,l:label,uri,title'), ('categoryrels', 'start,end,type'),
        ('ontologynodes', 'id,l:label,uri,title'), ('ontologyrels', 'start,end,type')
), written AS (
    SELECT lower(label) || 'nodes' AS folder, [id] AS line, id FROM node_index
    UNION ALL SELECT lower(start_label) || 'rels', [start_id, end_id], NULL FROM relationships
)
SELECT
    folder,
    replace(header, ',', chr(9)) AS header,
    count(line) AS row_count,
    count(DISTINCT line) AS distinct_rows,
    min(id) AS min_id,
    max(id) AS max_id
FROM folders LEFT JOIN written USING (folder)
GROUP BY ALL

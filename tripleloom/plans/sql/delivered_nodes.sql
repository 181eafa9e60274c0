SELECT
    label, uri, id,
    replace(
        if(label = 'Page', 'resource id l:label address title', 'id l:label resource title'),
        ' ', chr(9)
    ) AS header,
    title, wiki_url, out_rels, in_rels
FROM node_properties

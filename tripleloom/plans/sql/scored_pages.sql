SELECT uri, id, title, score, in_links, out_links, component_uri, class_uri
FROM page_nodes
JOIN page_rank USING (uri)
JOIN page_degrees USING (uri)
JOIN weak_components USING (uri)
JOIN most_specific_class USING (uri)

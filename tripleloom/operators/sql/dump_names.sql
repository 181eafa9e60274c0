SELECT unnest([
    'dump_wiki', 'dump_labels', 'dump_links', 'dump_categories', 'dump_broader', 'dump_types'
]) AS dump

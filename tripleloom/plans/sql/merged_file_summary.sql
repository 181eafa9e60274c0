SELECT
    regexp_replace(folder, '(nodes|rels)$', '_\1.csv') AS file_name,
    header,
    row_count,
    distinct_rows,
    0::BIGINT AS ragged_rows
FROM folder_summary

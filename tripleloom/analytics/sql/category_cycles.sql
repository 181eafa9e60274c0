SELECT
    down.uri,
    min(down.ancestor_uri) AS group_uri,
    count(*) AS group_size,
    bool_or(down.uri = down.ancestor_uri AND down.distance = 1) AS self_loop
FROM category_closure down
JOIN category_closure up ON up.uri = down.ancestor_uri AND up.ancestor_uri = down.uri
GROUP BY down.uri

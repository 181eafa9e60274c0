-- DuckDB lowers letter by letter, so the dotted capital I and the final sigma are replaced first.
WITH bare AS (
    SELECT uri, in_links, regexp_replace(trim(title, ' '), ' \([^()]*\)$', '') AS text
    FROM page_nodes JOIN page_degrees USING (uri)
    WHERE title IS NOT NULL
), named AS (
    SELECT uri, in_links, lower(
        regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')
    ) AS name
    FROM bare
)
SELECT
    uri,
    name,
    count(*) OVER (PARTITION BY name) AS meanings,
    in_links,
    first(uri) OVER (PARTITION BY name ORDER BY in_links DESC, uri) AS main_uri
FROM named
QUALIFY meanings > 1

WITH RECURSIVE steps AS (
    SELECT t.subject AS uri, count(DISTINCT t.iri) AS targets, min(t.iri) AS next_uri
    FROM (SELECT {triple_terms} AS t FROM dump_redirects)
    WHERE t.predicate = 'http://kb.example/ontology/wikiPageRedirects' AND t.iri <> ''
        AND NOT regexp_matches(t.subject, '^http://kb\.example/resource/(File|Category):')
        AND NOT regexp_matches(t.iri, '^http://kb\.example/resource/(File|Category):')
    GROUP BY t.subject
), passed (uri, name) AS (
    SELECT uri, next_uri FROM steps
    UNION
    SELECT passed.uri, next_uri FROM passed JOIN steps ON steps.uri = name
), ends AS (
    SELECT uri, count(*) AS names,
        max(name) FILTER (name NOT IN (SELECT uri FROM steps)) AS final_uri
    FROM passed GROUP BY uri
)
SELECT
    uri, targets, next_uri, final_uri,
    if(final_uri IS NULL, NULL, names)::INT AS hops,
    CASE
        WHEN final_uri IS NULL THEN 'loop'
        WHEN final_uri IN (SELECT uri FROM pages_joined) THEN 'resolved'
        ELSE 'broken'
    END AS status
FROM steps JOIN ends USING (uri)

SELECT
    ab.src AS person_uri,
    bc.dst AS place_uri,
    count(*) AS organisations,
    min(ab.dst) AS first_organisation,
    bool_or(ac.src IS NOT NULL) AS direct
FROM links ab
JOIN links bc ON bc.src = ab.dst AND bc.dst <> ab.src
LEFT JOIN links ac ON ac.src = ab.src AND ac.dst = bc.dst
WHERE ab.src IN (SELECT page FROM typings WHERE class = 'http://kb.example/ontology/Person')
    AND ab.dst IN (SELECT page FROM typings WHERE class = 'http://kb.example/ontology/Organisation')
    AND bc.dst IN (SELECT page FROM typings WHERE class = 'http://kb.example/ontology/Place')
GROUP BY ab.src, bc.dst

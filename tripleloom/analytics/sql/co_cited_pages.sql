SELECT
    a.dst AS uri,
    row_number() OVER (PARTITION BY a.dst ORDER BY count(*) DESC, b.dst)::INT AS position,
    b.dst AS related_uri,
    count(*) AS shared_sources
FROM links a JOIN links b ON a.src = b.src AND a.dst <> b.dst
GROUP BY a.dst, b.dst
HAVING count(*) >= 2
QUALIFY position <= 5

SELECT
    change_id,
    CASE
        WHEN changed_at IS NULL THEN 'no_time'
        WHEN dump IS NULL OR dump NOT IN (FROM dump_names) THEN 'bad_dump'
        WHEN op IS NULL OR op NOT IN ('add', 'remove') THEN 'bad_op'
        WHEN value IS NULL OR {triple_terms}.subject = '' THEN 'bad_line'
        ELSE 'valid'
    END AS status,
    deliveries,
    epoch_us(published_at) - epoch_us(changed_at) > 3600000000 AS late
FROM (SELECT *, count(*) AS deliveries FROM change_feed GROUP BY ALL)

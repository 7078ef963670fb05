WITH s AS (
    SELECT DISTINCT id, domain, sg_image_created AS seen, name
    FROM dataset_history
    WHERE sg_image_created > TIMESTAMP '2022-01-01 00:00:00' AND id IS NOT NULL
),
steps AS (
    SELECT id, domain, seen, lag(seen) OVER (PARTITION BY id, domain ORDER BY seen) AS before
    FROM (SELECT DISTINCT id, domain, seen FROM s)
),
went AS (
    SELECT t.id, t.domain, t.seen, t.before, s.name,
           row_number() OVER (PARTITION BY t.id, t.domain, t.seen ORDER BY s.name NULLS FIRST) AS n
    FROM steps t JOIN s ON s.id = t.id AND s.domain IS NOT DISTINCT FROM t.domain AND s.seen = t.before
    WHERE NOT EXISTS (
        SELECT 1 FROM s AS o WHERE o.id = t.id AND o.domain IS NOT DISTINCT FROM t.domain
        AND o.seen = t.seen AND o.name IS NOT DISTINCT FROM s.name)
),
came AS (
    SELECT t.id, t.domain, t.seen, s.name,
           row_number() OVER (PARTITION BY t.id, t.domain, t.seen ORDER BY s.name NULLS FIRST) AS n
    FROM steps t JOIN s ON s.id = t.id AND s.domain IS NOT DISTINCT FROM t.domain AND s.seen = t.seen
    WHERE t.before IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM s AS o WHERE o.id = t.id AND o.domain IS NOT DISTINCT FROM t.domain
        AND o.seen = t.before AND o.name IS NOT DISTINCT FROM s.name)
)
SELECT w.id, w.domain, w.seen AS renamed_at, w.before AS prev_seen_at, w.name AS old_name, c.name AS new_name
FROM went w JOIN came c ON c.id = w.id AND c.domain IS NOT DISTINCT FROM w.domain AND c.seen = w.seen AND c.n = w.n

WITH instants AS (
    SELECT sg_image_created AS instant,
           row_number() OVER (ORDER BY sg_image_created) AS n,
           lead(sg_image_created) OVER (ORDER BY sg_image_created) AS next_instant
    FROM (SELECT DISTINCT sg_image_created FROM dataset_history)
),
states AS (
    SELECT DISTINCT id, domain, name, description, updated_at, created_at, classification, metadata,
           permalink, link, owner, sg_image_created AS instant
    FROM dataset_history
),
runs AS (
    SELECT s.*, i.next_instant,
           i.n - row_number() OVER (
               PARTITION BY id, domain, name, description, updated_at, created_at, classification, metadata,
                            permalink, link, owner
               ORDER BY i.n
           ) AS run
    FROM states s JOIN instants i USING (instant)
)
SELECT id, domain, name, description, updated_at, created_at, classification, metadata, permalink, link, owner,
       min(instant) AS valid_from,
       CASE WHEN bool_or(next_instant IS NULL) THEN NULL ELSE max(next_instant) END AS valid_to
FROM runs
GROUP BY id, domain, name, description, updated_at, created_at, classification, metadata, permalink, link, owner, run

WITH RECURSIVE h AS (
    SELECT * FROM dataset_history
    WHERE sg_image_created > TIMESTAMP '2022-01-01 00:00:00' AND id IS NOT NULL AND domain IS NOT NULL
),
bounds AS (SELECT id, domain, min(sg_image_created) AS first_seen, max(sg_image_created) AS last_seen FROM h GROUP BY ALL),
listings AS (
    SELECT b.*,
           (SELECT min(name) FROM h WHERE h.id = b.id AND h.domain = b.domain AND sg_image_created = first_seen) AS first_name,
           (SELECT min(name) FROM h WHERE h.id = b.id AND h.domain = b.domain AND sg_image_created = last_seen) AS last_name
    FROM bounds b
),
links AS (
    SELECT a.id, a.domain, a.last_seen, b.id AS next_id
    FROM listings a JOIN listings b ON b.domain = a.domain AND b.id <> a.id AND b.first_seen > a.last_seen AND b.first_name = a.last_name
    QUALIFY row_number() OVER (PARTITION BY a.id, a.domain ORDER BY b.first_seen, b.id) = 1
),
chains AS (
    SELECT id, domain, next_id AS final_id FROM links
    UNION ALL
    SELECT c.id, c.domain, l.next_id FROM chains c JOIN links l ON l.domain = c.domain AND l.id = c.final_id
)
SELECT l.id, l.domain, l.last_seen, l.next_id, c.final_id,
       f.last_seen = (SELECT max(sg_image_created) FROM dataset_history) AS exists_in_latest
FROM links l
JOIN chains c ON c.id = l.id AND c.domain = l.domain
     AND NOT EXISTS (SELECT 1 FROM links m WHERE m.domain = c.domain AND m.id = c.final_id)
JOIN listings f ON f.domain = c.domain AND f.id = c.final_id

WITH h AS (
    SELECT *, CAST(CAST(sg_image_created AS DATE) AS TIMESTAMP) AS day
    FROM dataset_history
    WHERE sg_image_created > TIMESTAMP '2022-01-01 00:00:00'
)
SELECT id, count(DISTINCT sg_image_created) AS images, min(sg_image_created) AS first_seen,
       max(sg_image_created) AS last_seen, count(DISTINCT domain) AS domains
FROM h WHERE id IS NOT NULL GROUP BY id

WITH h AS (
    SELECT *, CAST(CAST(sg_image_created AS DATE) AS TIMESTAMP) AS day
    FROM dataset_history
    WHERE sg_image_created > TIMESTAMP '2022-01-01 00:00:00'
)
SELECT CAST(date_trunc('week', first_seen) AS TIMESTAMP) AS week, count(*) AS entries
FROM (SELECT id, min(sg_image_created) AS first_seen FROM h WHERE id IS NOT NULL GROUP BY id)
GROUP BY 1

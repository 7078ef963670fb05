WITH h AS (
    SELECT *, CAST(CAST(sg_image_created AS DATE) AS TIMESTAMP) AS day
    FROM dataset_history
    WHERE sg_image_created > TIMESTAMP '2022-01-01 00:00:00'
)
SELECT day, domain, count(DISTINCT id) AS entries FROM h WHERE id IS NOT NULL GROUP BY day, domain

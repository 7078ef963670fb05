WITH h AS (
    SELECT *, CAST(CAST(sg_image_created AS DATE) AS TIMESTAMP) AS day
    FROM dataset_history
    WHERE sg_image_created > TIMESTAMP '2022-01-01 00:00:00'
),
obs AS (SELECT DISTINCT day FROM h)
SELECT o.day, (SELECT max(p.day) FROM obs p WHERE p.day < o.day) AS prev_day FROM obs o

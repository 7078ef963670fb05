WITH h AS (
    SELECT id, CAST(CAST(sg_image_created AS DATE) AS TIMESTAMP) AS day
    FROM dataset_history WHERE sg_image_created > TIMESTAMP '2022-01-01 00:00:00'
),
obs AS (SELECT DISTINCT day FROM h),
present AS (SELECT DISTINCT id, day FROM h WHERE id IS NOT NULL),
life AS (SELECT id, min(day) AS first_day, max(day) AS last_day, count(*) AS days_present FROM present GROUP BY id)
SELECT l.id, l.first_day, l.last_day, l.days_present,
       (SELECT count(*) FROM obs o WHERE o.day BETWEEN l.first_day AND l.last_day) AS days_observed,
       l.days_present / (SELECT count(*) FROM obs o WHERE o.day BETWEEN l.first_day AND l.last_day) AS availability
FROM life l

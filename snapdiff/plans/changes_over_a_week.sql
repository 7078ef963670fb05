WITH h AS (
    SELECT id, CAST(CAST(sg_image_created AS DATE) AS TIMESTAMP) AS day
    FROM dataset_history
    WHERE sg_image_created > TIMESTAMP '2022-01-01 00:00:00'
),
days AS (SELECT DISTINCT day FROM h),
pairs AS (
    SELECT d.day, max(e.day) AS earlier
    FROM days d JOIN days e ON e.day <= d.day - INTERVAL 7 DAY
    GROUP BY d.day
)
SELECT p.day, h.id, TRUE AS is_added
FROM pairs p JOIN h ON h.day = p.day
WHERE NOT EXISTS (SELECT 1 FROM h o WHERE o.day = p.earlier AND o.id = h.id)
UNION ALL
SELECT p.day, h.id, h.id IS NULL AS is_added
FROM pairs p JOIN h ON h.day = p.earlier
WHERE NOT EXISTS (SELECT 1 FROM h o WHERE o.day = p.day AND o.id = h.id)

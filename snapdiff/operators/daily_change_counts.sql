WITH h AS (
    SELECT *, CAST(CAST(sg_image_created AS DATE) AS TIMESTAMP) AS day
    FROM dataset_history
    WHERE sg_image_created > TIMESTAMP '2022-01-01 00:00:00'
),
obs AS (SELECT DISTINCT day FROM h),
steps AS (
    SELECT o.day, (SELECT max(p.day) FROM obs p WHERE p.day < o.day) AS prev
    FROM obs o
),
appeared AS (
    SELECT s.day, c.id, TRUE AS is_added
    FROM steps s JOIN h c ON c.day = s.day
    WHERE s.prev IS NOT NULL
      AND (c.id IS NULL OR NOT EXISTS (SELECT 1 FROM h p WHERE p.day = s.prev AND p.id = c.id))
),
vanished AS (
    SELECT s.day, p.id, p.id IS NULL AS is_added
    FROM steps s JOIN h p ON p.day = s.prev
    WHERE p.id IS NULL OR NOT EXISTS (SELECT 1 FROM h c WHERE c.day = s.day AND c.id = p.id)
),
daily AS (
    SELECT day, id, is_added FROM appeared
    UNION ALL
    SELECT day, id, is_added FROM vanished
)
SELECT day, count(*) FILTER (WHERE is_added) AS added, count(*) FILTER (WHERE NOT is_added) AS removed
FROM daily GROUP BY day

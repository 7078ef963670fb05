WITH h AS (
    SELECT *, CAST(CAST(sg_image_created AS DATE) AS TIMESTAMP) AS day
    FROM dataset_history
    WHERE sg_image_created > TIMESTAMP '2022-01-01 00:00:00'
),
ordinals AS (SELECT day, row_number() OVER (ORDER BY day) AS k FROM (SELECT DISTINCT day FROM h)),
present AS (
    SELECT p.id, p.day, o.k
    FROM (SELECT DISTINCT id, day FROM h WHERE id IS NOT NULL) p JOIN ordinals o USING (day)
),
marked AS (
    SELECT id, day, k,
           CASE WHEN EXISTS (SELECT 1 FROM present q WHERE q.id = m.id AND q.k = m.k - 1) THEN 0 ELSE 1 END AS starts
    FROM present m
),
runs AS (SELECT id, day, sum(starts) OVER (PARTITION BY id ORDER BY k) AS run FROM marked),
spans AS (
    SELECT id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days
    FROM runs GROUP BY id, run
)
SELECT id, first_day, last_day, days FROM spans

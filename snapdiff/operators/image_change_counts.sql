WITH h AS (
    SELECT *, CAST(CAST(sg_image_created AS DATE) AS TIMESTAMP) AS day
    FROM dataset_history
    WHERE sg_image_created > TIMESTAMP '2022-01-01 00:00:00'
),
inst AS (SELECT DISTINCT sg_image_created AS t FROM h),
steps AS (SELECT i.t, (SELECT max(j.t) FROM inst j WHERE j.t < i.t) AS p FROM inst i)
SELECT s.t AS image_created, s.p AS prev_created,
       (SELECT count(*) FROM h WHERE sg_image_created = s.t) AS rows,
       (SELECT count(*) FROM h c WHERE c.sg_image_created = s.t
          AND (c.id IS NULL OR NOT EXISTS (SELECT 1 FROM h q WHERE q.sg_image_created = s.p AND q.id = c.id))) AS added,
       (SELECT count(*) FROM h q WHERE q.sg_image_created = s.p
          AND (q.id IS NULL OR NOT EXISTS (SELECT 1 FROM h c WHERE c.sg_image_created = s.t AND c.id = q.id))) AS removed
FROM steps s WHERE s.p IS NOT NULL

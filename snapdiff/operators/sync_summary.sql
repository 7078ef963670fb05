WITH resolved AS (
    SELECT image_hash, image_tag, CAST(replace(created, 'T', ' ') AS TIMESTAMP) AS created
    FROM (
        SELECT image_hash, created,
               list_max(list_filter(tags, lambda t: t IS NOT NULL AND length(t) = 15)) AS image_tag
        FROM image_manifest
    )
    WHERE image_tag IS NOT NULL
),
daily_images AS (
    SELECT image_hash, image_tag, created FROM resolved
    QUALIFY row_number() OVER (PARTITION BY CAST(created AS DATE) ORDER BY created, image_hash) = 1
),
pending AS (
    SELECT CAST(row_number() OVER (ORDER BY created, image_hash) AS INTEGER) AS seq,
           image_hash, image_tag, created
    FROM daily_images d
    WHERE NOT EXISTS (SELECT 1 FROM dataset_history x WHERE x.sg_image_tag = d.image_tag)
)
SELECT (SELECT count(*) FROM daily_images) AS available,
       (SELECT count(*) FROM (SELECT DISTINCT sg_image_hash, sg_image_tag, sg_image_created FROM dataset_history)) AS loaded,
       (SELECT count(*) FROM pending) AS pending,
       (SELECT image_tag FROM pending ORDER BY seq LIMIT 1) AS first_pending_tag,
       (SELECT image_tag FROM pending ORDER BY seq DESC LIMIT 1) AS last_pending_tag

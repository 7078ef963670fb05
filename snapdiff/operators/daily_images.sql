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
)
SELECT image_hash, image_tag, created FROM daily_images

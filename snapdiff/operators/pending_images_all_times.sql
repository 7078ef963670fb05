WITH resolved AS (
    SELECT image_hash, image_tag, CAST(replace(created, 'T', ' ') AS TIMESTAMP) AS created
    FROM (
        SELECT image_hash, created,
               list_max(list_filter(tags, lambda t: t IS NOT NULL AND length(t) = 15)) AS image_tag
        FROM image_manifest
    )
    WHERE image_tag IS NOT NULL
),
pending AS (
    SELECT CAST(row_number() OVER (ORDER BY created, image_hash) AS INTEGER) AS seq,
           image_hash, image_tag, created
    FROM resolved d
    WHERE NOT EXISTS (SELECT 1 FROM dataset_history x WHERE x.sg_image_tag = d.image_tag)
)
SELECT seq, image_hash, image_tag, created FROM pending

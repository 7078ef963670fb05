WITH resolved AS (
    SELECT image_hash, image_tag, CAST(replace(created, 'T', ' ') AS TIMESTAMP) AS created
    FROM (
        SELECT image_hash, created,
               list_max(list_filter(tags, lambda t: t IS NOT NULL AND length(t) = 15)) AS image_tag
        FROM image_manifest
    )
    WHERE image_tag IS NOT NULL
),
loaded AS (
    SELECT sg_image_hash AS image_hash, list_sort(list(DISTINCT sg_image_tag)) AS loaded_tags
    FROM dataset_history GROUP BY sg_image_hash
)
SELECT l.image_hash, l.loaded_tags, r.image_tag AS manifest_tag
FROM loaded l JOIN image_manifest m ON m.image_hash = l.image_hash
LEFT JOIN resolved r ON r.image_hash = l.image_hash
WHERE r.image_tag IS NULL OR l.loaded_tags <> [r.image_tag]

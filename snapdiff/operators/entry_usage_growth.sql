WITH h AS (
    SELECT id, sg_image_created,
           CAST(json_extract(resource, '$.page_views.page_views_total') AS BIGINT) AS views,
           CAST(json_extract(resource, '$.download_count') AS BIGINT) AS downloads
    FROM dataset_history
    WHERE sg_image_created > TIMESTAMP '2022-01-01 00:00:00' AND id IS NOT NULL
),
s AS (
    SELECT id, sg_image_created, max(views) AS views, max(downloads) AS downloads
    FROM h GROUP BY id, sg_image_created
),
b AS (SELECT id, min(sg_image_created) AS fs, max(sg_image_created) AS ls FROM s GROUP BY id)
SELECT b.id, b.fs AS first_seen, b.ls AS last_seen, f.views AS first_views, l.views AS last_views,
       l.views - f.views AS views_gained, l.downloads - f.downloads AS downloads_gained
FROM b
JOIN s f ON f.id = b.id AND f.sg_image_created = b.fs
JOIN s l ON l.id = b.id AND l.sg_image_created = b.ls

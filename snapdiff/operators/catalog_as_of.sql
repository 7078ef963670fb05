WITH ch AS (
    SELECT *, CAST(CAST(sg_image_created AS DATE) AS TIMESTAMP) AS day
    FROM dataset_history
    WHERE sg_image_created > TIMESTAMP '2022-01-01 00:00:00'
      AND sg_image_created <= TIMESTAMP '2022-03-01 00:00:00'
),
bounds AS (
    SELECT id, min(sg_image_created) AS fs, max(sg_image_created) AS ls
    FROM ch WHERE id IS NOT NULL GROUP BY id
),
catalog AS (
    SELECT l.id, l.domain, l.name, l.description, l.updated_at, l.created_at, l.resource,
           l.classification, l.metadata, l.permalink, l.link, l.owner,
           b.fs AS first_seen, b.ls AS last_seen,
           f.sg_image_tag AS first_seen_in_tag, l.sg_image_tag AS last_seen_in_tag,
           f.sg_image_hash AS first_seen_in_image, l.sg_image_hash AS last_seen_in_image,
           coalesce(b.ls = (SELECT max(sg_image_created) FROM ch), FALSE) AS exists_in_latest
    FROM bounds b
    JOIN ch f ON f.id = b.id AND f.sg_image_created = b.fs
    JOIN ch l ON l.id = b.id AND l.sg_image_created = b.ls
)
SELECT * FROM catalog

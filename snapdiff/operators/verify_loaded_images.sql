WITH checked AS (
    SELECT sg_image_hash AS image_hash, max(sg_image_tag) AS tag FROM dataset_history
    WHERE sg_image_hash IN (SELECT image_hash FROM snapshot_exports)
    GROUP BY sg_image_hash
),
loaded AS (
    SELECT c.image_hash, x.id, x.domain, x.name, x.description, x.updated_at, x.created_at, x.resource, x.classification, x.metadata, x.permalink, x.link, x.owner
    FROM checked c JOIN dataset_history x ON x.sg_image_hash = c.image_hash AND x.sg_image_tag = c.tag
),
staged AS (
    SELECT x.image_hash, x.id, x.domain, x.name, x.description, x.updated_at, x.created_at, x.resource, x.classification, x.metadata, x.permalink, x.link, x.owner
    FROM snapshot_exports x WHERE x.image_hash IN (SELECT image_hash FROM checked)
),
differ AS (
    SELECT DISTINCT image_hash FROM (
        (SELECT * FROM loaded EXCEPT ALL SELECT * FROM staged)
        UNION ALL
        (SELECT * FROM staged EXCEPT ALL SELECT * FROM loaded)
    )
)
SELECT c.image_hash,
       (SELECT count(*) FROM loaded l WHERE l.image_hash = c.image_hash) AS history_rows,
       (SELECT count(*) FROM staged s WHERE s.image_hash = c.image_hash) AS export_rows,
       c.image_hash NOT IN (SELECT image_hash FROM differ) AS matching
FROM checked c

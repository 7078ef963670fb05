WITH a AS (
    SELECT id FROM dataset_history
    WHERE sg_image_created = (SELECT min(sg_image_created) FROM dataset_history
                              WHERE sg_image_created >= TIMESTAMP '2022-02-01 00:00:00')
),
b AS (
    SELECT id FROM dataset_history
    WHERE sg_image_created = (SELECT max(sg_image_created) FROM dataset_history)
)
SELECT id, TRUE AS is_added FROM b WHERE id IS NULL OR id NOT IN (SELECT id FROM a WHERE id IS NOT NULL)
UNION ALL
SELECT id, id IS NULL AS is_added FROM a WHERE id IS NULL OR id NOT IN (SELECT id FROM b WHERE id IS NOT NULL)

WITH d AS (SELECT DISTINCT sg_image_hash, sg_image_tag, sg_image_created FROM dataset_history),
top1 AS (SELECT * FROM d ORDER BY sg_image_created DESC, sg_image_tag DESC LIMIT 1)
SELECT (SELECT count(*) FROM d) AS loaded_images, t.sg_image_hash AS newest_hash,
       t.sg_image_tag AS newest_tag, t.sg_image_created AS newest_created
FROM (SELECT 1 AS one) LEFT JOIN top1 t ON TRUE

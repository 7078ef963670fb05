SELECT sg_image_hash, sg_image_tag, sg_image_created, count(*) AS rows
FROM dataset_history GROUP BY sg_image_hash, sg_image_tag, sg_image_created

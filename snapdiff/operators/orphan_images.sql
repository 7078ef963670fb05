SELECT sg_image_hash, sg_image_tag, sg_image_created, count(*) AS rows
FROM dataset_history h
WHERE NOT EXISTS (SELECT 1 FROM image_manifest m WHERE m.image_hash = h.sg_image_hash)
GROUP BY sg_image_hash, sg_image_tag, sg_image_created

SELECT sg_image_hash, sg_image_tag, id, count(*) AS rows, count(DISTINCT domain) AS domains
FROM dataset_history WHERE id IS NOT NULL
GROUP BY sg_image_hash, sg_image_tag, id HAVING count(*) >= 2

SELECT sg_image_hash, sg_image_tag, sg_image_created, count(*) AS rows,
       count(DISTINCT id) AS distinct_ids, count(*) FILTER (WHERE id IS NULL) AS null_id_rows
FROM dataset_history GROUP BY sg_image_hash, sg_image_tag, sg_image_created

SELECT CAST(CAST(sg_image_created AS DATE) AS TIMESTAMP) AS day,
       count(DISTINCT sg_image_created) AS images, min(sg_image_created) AS first_created,
       max(sg_image_created) AS last_created
FROM dataset_history GROUP BY 1 HAVING count(DISTINCT sg_image_created) >= 2

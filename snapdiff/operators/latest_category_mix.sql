WITH h AS (
    SELECT * FROM dataset_history WHERE sg_image_created > TIMESTAMP '2022-01-01 00:00:00'
),
latest AS (
    SELECT DISTINCT unnest(CAST(json_extract(classification, '$.categories') AS VARCHAR[])) AS category, id
    FROM h
    WHERE sg_image_created = (SELECT max(sg_image_created) FROM h) AND id IS NOT NULL
)
SELECT category, count(*) AS entries FROM latest WHERE category IS NOT NULL GROUP BY category

WITH h AS (
    SELECT * FROM dataset_history WHERE sg_image_created > TIMESTAMP '2022-01-01 00:00:00'
),
latest AS (
    SELECT DISTINCT json_extract_string(metadata, '$.license') AS license, id
    FROM h
    WHERE sg_image_created = (SELECT max(sg_image_created) FROM h) AND id IS NOT NULL
)
SELECT license, count(*) AS entries,
       count(*) / (SELECT count(DISTINCT id) FROM latest) AS share
FROM latest GROUP BY license

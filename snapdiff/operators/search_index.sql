WITH h AS (SELECT * FROM dataset_history WHERE sg_image_created > TIMESTAMP '2022-01-01 00:00:00' AND id IS NOT NULL),
last AS (SELECT id, name, description FROM h QUALIFY sg_image_created = max(sg_image_created) OVER (PARTITION BY id)),
texts AS (
    SELECT DISTINCT id, name AS text, 1 AS is_name FROM last
    UNION ALL
    SELECT DISTINCT id, description, 0 FROM last
),
words AS (SELECT id, is_name, lower(unnest(regexp_extract_all(text, '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM texts)
SELECT word, id, CAST(sum(is_name) AS BIGINT) AS in_name, CAST(sum(1 - is_name) AS BIGINT) AS in_description,
       count(*) OVER (PARTITION BY word) AS entries
FROM words GROUP BY word, id

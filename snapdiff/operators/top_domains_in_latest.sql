WITH h AS (
    SELECT *, CAST(CAST(sg_image_created AS DATE) AS TIMESTAMP) AS day
    FROM dataset_history
    WHERE sg_image_created > TIMESTAMP '2022-01-01 00:00:00'
),
n AS (
    SELECT domain, count(DISTINCT id) AS entries FROM h
    WHERE sg_image_created = (SELECT max(sg_image_created) FROM h) AND domain IS NOT NULL
    GROUP BY domain
)
SELECT CAST(row_number() OVER (ORDER BY entries DESC, domain) AS INTEGER) AS rank, domain, entries
FROM n ORDER BY rank LIMIT 10

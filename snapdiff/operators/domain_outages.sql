WITH h AS (
    SELECT domain, id, CAST(CAST(sg_image_created AS DATE) AS TIMESTAMP) AS day
    FROM dataset_history WHERE sg_image_created > TIMESTAMP '2022-01-01 00:00:00'
),
days AS (SELECT DISTINCT day FROM h),
here AS (SELECT DISTINCT domain, day, id FROM h WHERE domain IS NOT NULL AND id IS NOT NULL),
steps AS (
    SELECT domain, day AS next_day, lag(day) OVER (PARTITION BY domain ORDER BY day) AS prev_day
    FROM (SELECT DISTINCT domain, day FROM here)
)
SELECT s.domain, min(d.day) AS first_day, max(d.day) AS last_day, CAST(count(*) AS INTEGER) AS days,
       (SELECT count(*) FROM here b WHERE b.domain = s.domain AND b.day = s.prev_day) AS entries_before,
       (SELECT count(*) FROM here b JOIN here a ON a.domain = b.domain AND a.id = b.id
        WHERE b.domain = s.domain AND b.day = s.prev_day AND a.day = s.next_day) AS entries_returned
FROM steps s JOIN days d ON d.day > s.prev_day AND d.day < s.next_day
GROUP BY s.domain, s.prev_day, s.next_day

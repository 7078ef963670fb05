WITH newest AS (SELECT max(sg_image_created) AS n FROM dataset_history),
updates AS (SELECT DISTINCT id, updated_at FROM dataset_history WHERE id IS NOT NULL AND updated_at IS NOT NULL),
pairs AS (
    SELECT a.id, a.updated_at, (SELECT max(b.updated_at) FROM updates b WHERE b.id = a.id AND b.updated_at < a.updated_at) AS prev
    FROM updates a
),
rhythm AS (
    SELECT id, count(*) AS updates, max(updated_at) AS last_update, max(epoch_us(updated_at) - epoch_us(prev)) AS gap
    FROM pairs GROUP BY id HAVING count(*) >= 2
)
SELECT id, updates, last_update, gap / 86400e6 AS longest_gap_days, (epoch_us(n) - epoch_us(last_update)) / 86400e6 AS wait_days
FROM rhythm, newest
WHERE epoch_us(n) - epoch_us(last_update) > gap
  AND id IN (SELECT id FROM dataset_history, newest WHERE sg_image_created = n)

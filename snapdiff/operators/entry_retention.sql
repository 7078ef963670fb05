WITH h AS (
    SELECT id, CAST(date_trunc('month', sg_image_created) AS TIMESTAMP) AS month
    FROM dataset_history
    WHERE sg_image_created > TIMESTAMP '2022-01-01 00:00:00'
),
cohorts AS (SELECT id, min(month) AS cohort FROM h WHERE id IS NOT NULL GROUP BY id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort),
seen AS (
    SELECT cohort, month, count(DISTINCT id) AS entries
    FROM h JOIN cohorts USING (id)
    GROUP BY cohort, month
)
SELECT s.cohort, m.month, s.cohort_size, coalesce(e.entries, 0) AS entries,
       coalesce(e.entries, 0) / CAST(s.cohort_size AS DOUBLE) AS share
FROM sizes s
JOIN (SELECT DISTINCT month FROM h) m ON m.month >= s.cohort
LEFT JOIN seen e ON e.cohort = s.cohort AND e.month = m.month

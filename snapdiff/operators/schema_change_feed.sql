WITH docs AS (
    SELECT id, domain, sg_image_created AS seen_at,
           CASE WHEN json_valid(resource) THEN CAST(resource AS JSON) END AS doc
    FROM dataset_history
    WHERE sg_image_created > TIMESTAMP '2022-01-01 00:00:00' AND id IS NOT NULL
),
lists AS (
    SELECT id, domain, seen_at,
           TRY_CAST(doc->'$.columns_field_name' AS VARCHAR[]) AS names,
           TRY_CAST(doc->'$.columns_datatype' AS VARCHAR[]) AS types
    FROM docs
    WHERE json_type(doc->'$.columns_field_name') = 'ARRAY'
),
axis AS (
    SELECT *, lag(seen_at) OVER (PARTITION BY id, domain ORDER BY seen_at) AS prev_at,
           lead(seen_at) OVER (PARTITION BY id, domain ORDER BY seen_at) AS next_at
    FROM (SELECT DISTINCT id, domain, seen_at FROM lists)
),
pairs AS (
    SELECT DISTINCT id, domain, seen_at, names[i] AS column_name, types[i] AS column_type
    FROM (SELECT *, unnest(range(1, len(names) + 1)) AS i FROM lists)
    WHERE names[i] IS NOT NULL
),
placed AS (
    SELECT p.*, a.prev_at, a.next_at
    FROM pairs p JOIN axis a ON p.id = a.id AND p.domain IS NOT DISTINCT FROM a.domain AND p.seen_at = a.seen_at
)
SELECT id, domain, seen_at, column_name, column_type, true AS is_added
FROM placed p
WHERE prev_at IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM pairs q
    WHERE q.id = p.id AND q.domain IS NOT DISTINCT FROM p.domain AND q.seen_at = p.prev_at
      AND q.column_name = p.column_name AND q.column_type IS NOT DISTINCT FROM p.column_type
)
UNION ALL
SELECT id, domain, next_at, column_name, column_type, false
FROM placed p
WHERE next_at IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM pairs q
    WHERE q.id = p.id AND q.domain IS NOT DISTINCT FROM p.domain AND q.seen_at = p.next_at
      AND q.column_name = p.column_name AND q.column_type IS NOT DISTINCT FROM p.column_type
)

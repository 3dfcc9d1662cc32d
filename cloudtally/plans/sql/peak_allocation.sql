-- Totals after every instant in one running sum; a day also has the total that holds as it begins.
WITH lives AS (
    SELECT created_at AS b,
           least(coalesce(deleted_at, TIMESTAMP '2026-07-01'), TIMESTAMP '2026-07-01') AS e,
           coalesce(vcpus, 0) AS v, coalesce(memory_mb, 0) AS m
    FROM vm_instances
    WHERE TRUE
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY extracted_at DESC) = 1
), days AS (
    SELECT CAST(unnest(generate_series(
        (SELECT CAST(min(b) AS DATE) FROM lives), DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS day
), turns AS (
    SELECT b AS moment, 1 AS i, v, m FROM lives WHERE b < e
    UNION ALL SELECT e, -1, -v, -m FROM lives WHERE b < e
    UNION ALL SELECT CAST(day AS TIMESTAMP), 0, 0, 0 FROM days
), totals AS (
    SELECT DISTINCT moment, sum(i) OVER upto AS i, sum(v) OVER upto AS v, sum(m) OVER upto AS m
    FROM turns WINDOW upto AS (ORDER BY moment RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT CAST(moment AS DATE) AS day, CAST(max(i) AS BIGINT) AS peak_instances,
       CAST(max(v) AS BIGINT) AS peak_vcpus, CAST(max(m) AS BIGINT) AS peak_memory
FROM totals WHERE CAST(moment AS DATE) IN (SELECT day FROM days)
GROUP BY ALL

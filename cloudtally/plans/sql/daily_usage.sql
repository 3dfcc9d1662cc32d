-- Daily allocated capacity by a range join of every day against every lifetime
-- (run clock 2026-07-01 00:00:00).
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY extracted_at DESC) AS rn
                 FROM vm_instances) WHERE rn = 1
), life AS (
  SELECT CAST(created_at AS DATE) AS s,
         CASE WHEN deleted_at IS NULL OR deleted_at > TIMESTAMP '2026-07-01 00:00:00'
              THEN DATE '2026-07-01' ELSE CAST(deleted_at AS DATE) END AS e,
         coalesce(vcpus, 0) AS v, coalesce(memory_mb, 0) AS m,
         coalesce(root_gb, 0) + coalesce(ephemeral_gb, 0) AS d
  FROM cur WHERE created_at IS NOT NULL
), days AS (
  SELECT CAST(unnest(generate_series(CAST(first_day AS TIMESTAMP), TIMESTAMP '2026-06-30 00:00:00',
                                     INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT min(s) AS first_day FROM life) WHERE first_day IS NOT NULL
)
SELECT days.day,
       CAST(coalesce(sum(v), 0) AS BIGINT) AS vcpus,
       CAST(coalesce(sum(m), 0) AS BIGINT) AS memory,
       CAST(coalesce(sum(d), 0) AS BIGINT) AS local_storage
FROM days LEFT JOIN life ON life.s <= days.day AND days.day < life.e
GROUP BY days.day

-- Every term day of every allocation joined with the instances that count on it (run 2026-07-01).
WITH terms AS (
    SELECT id, project_id, CAST(start_date AS DATE) AS b,
           least(coalesce(CAST(end_date AS DATE), DATE '2026-07-01'), DATE '2026-07-01') AS e
    FROM {allocation_table} AS a WHERE project_id IS NOT NULL AND start_date IS NOT NULL
), days AS (
    SELECT id, project_id, CAST(unnest(generate_series(CAST(b AS TIMESTAMP), CAST(e - 1 AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
    FROM terms WHERE b < e
), lives AS (
    SELECT project_id, CAST(created_at AS DATE) AS b,
           CASE WHEN deleted_at IS NULL OR deleted_at > TIMESTAMP '2026-07-01' THEN DATE '2026-07-01'
                ELSE CAST(deleted_at AS DATE) END AS e,
           coalesce(vcpus, 0) AS v, coalesce(memory_mb, 0) AS m, coalesce(root_gb, 0) + coalesce(ephemeral_gb, 0) AS s
    FROM {current_instances} AS i WHERE created_at IS NOT NULL
), used AS (
    SELECT d.id, d.project_id, d.day, coalesce(sum(v), 0) AS v, coalesce(sum(m), 0) AS m, coalesce(sum(s), 0) AS s
    FROM days AS d LEFT JOIN lives AS l ON l.project_id = d.project_id AND l.b <= d.day AND d.day < l.e
    GROUP BY ALL
)
SELECT u.id AS allocation_id, u.project_id, count(*) AS term_days, CAST(sum(v) AS BIGINT) AS vcpu_days,
       CAST(sum(m) AS BIGINT) AS memory_mb_days, CAST(sum(s) AS BIGINT) AS storage_gb_days,
       CAST(max(v) AS BIGINT) AS peak_vcpus, any_value(q.quota_vcpus) AS quota_vcpus,
       CASE WHEN any_value(q.quota_vcpus) > 0
            THEN CAST(sum(v) AS DOUBLE) / (any_value(q.quota_vcpus) * count(*)) END AS used_share
FROM used AS u LEFT JOIN {project_quotas} AS q ON q.project_id = u.project_id
GROUP BY u.id, u.project_id

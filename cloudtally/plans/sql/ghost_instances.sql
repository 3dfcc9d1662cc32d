-- Live instances on hosts whose every compute-node record is deleted by the run (2026-07-01).
WITH retired AS (
    SELECT split_part(hypervisor_hostname, '.', 1) AS host, max(deleted_at) AS retired_at
    FROM compute_nodes GROUP BY ALL
    HAVING count(*) = count(*) FILTER (WHERE deleted_at <= TIMESTAMP '2026-07-01')
)
SELECT i.uuid, i.project_id, r.host, r.retired_at, i.vcpus, i.memory_mb,
       (SELECT count(*) FROM generate_series(CAST(r.retired_at AS DATE), DATE '2026-06-30', INTERVAL 1 DAY) AS d(day)
        WHERE day >= CAST(i.created_at AS DATE)) AS ghost_days
FROM {current_instances} AS i JOIN retired AS r ON r.host = split_part(i.host, '.', 1)
WHERE i.deleted = 0 AND i.deleted_at IS NULL

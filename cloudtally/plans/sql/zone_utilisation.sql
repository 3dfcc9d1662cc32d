-- Capacity of every poll's hypervisors beside the instances that run at it, each looked up by host.
WITH polls AS (
    SELECT DISTINCT ON (snapshot_at) * FROM compute_listings WHERE aggregates IS NOT NULL AND hypervisors IS NOT NULL
), aggs AS (
    SELECT snapshot_at, unnest(aggregates) AS a, generate_subscripts(aggregates, 1) AS pos FROM polls
), members AS (
    SELECT snapshot_at, pos, split_part(unnest(a.hosts), '.', 1) AS host,
           CASE WHEN regexp_matches(a.id, '^[^!]*!([^@]*)@(.*)$')
                THEN regexp_extract(a.id, '^[^!]*!([^@]*)@(.*)$', 1) ELSE a.availability_zone END AS zone
    FROM aggs
), placed AS (
    SELECT snapshot_at, host, arg_max(zone, pos) AS zone FROM members WHERE zone <> '' GROUP BY ALL
), listed AS (
    SELECT snapshot_at, unnest(hypervisors) AS h FROM polls
), hyps AS (
    SELECT l.snapshot_at, split_part(h.hypervisor_hostname, '.', 1) AS host, h.vcpus AS c, h.memory_mb AS m,
           coalesce(p.zone, CASE WHEN regexp_matches(h.id, '^[^!]*!([^@]*)@(.*)$')
                                 THEN regexp_extract(h.id, '^[^!]*!([^@]*)@(.*)$', 1) END) AS zone
    FROM listed AS l LEFT JOIN placed AS p
      ON p.snapshot_at = l.snapshot_at AND p.host = split_part(h.hypervisor_hostname, '.', 1)
), capacity AS (
    SELECT snapshot_at, zone, count(DISTINCT host) AS hosts, coalesce(sum(c), 0) AS cpus, coalesce(sum(m), 0) AS memory_mb
    FROM hyps GROUP BY ALL
), host_zones AS (
    SELECT snapshot_at, host, max(zone) AS zone FROM hyps GROUP BY ALL
), running AS (
    SELECT p.snapshot_at, z.zone, count(*) AS n, sum(coalesce(i.vcpus, 0)) AS v, sum(coalesce(i.memory_mb, 0)) AS m
    FROM polls AS p
    JOIN {current_instances} AS i ON i.created_at <= p.snapshot_at AND (i.deleted_at IS NULL OR i.deleted_at > p.snapshot_at)
    LEFT JOIN host_zones AS z ON z.snapshot_at = p.snapshot_at AND z.host = split_part(i.host, '.', 1)
    GROUP BY ALL
)
SELECT coalesce(c.snapshot_at, r.snapshot_at) AS snapshot_at, coalesce(c.zone, r.zone) AS availability_zone,
       coalesce(c.hosts, 0) AS hosts, CAST(coalesce(c.cpus, 0) AS BIGINT) AS cpus,
       CAST(coalesce(c.memory_mb, 0) AS BIGINT) AS memory_mb, coalesce(r.n, 0) AS instances,
       CAST(coalesce(r.v, 0) AS BIGINT) AS vcpus, CAST(coalesce(r.m, 0) AS BIGINT) AS memory,
       CASE WHEN c.cpus > 0 THEN coalesce(r.v, 0) / c.cpus END AS cpu_ratio,
       CASE WHEN c.memory_mb > 0 THEN coalesce(r.m, 0) / c.memory_mb END AS memory_ratio
FROM capacity AS c FULL JOIN running AS r ON r.snapshot_at = c.snapshot_at AND r.zone IS NOT DISTINCT FROM c.zone

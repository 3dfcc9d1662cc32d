-- Current instances with the zone of their exact host in the newest topology.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY extracted_at DESC) AS rn
                 FROM vm_instances) WHERE rn = 1
), latest AS (
  SELECT * FROM compute_listings
  WHERE snapshot_at = (SELECT max(snapshot_at) FROM compute_listings) LIMIT 1
), aggs AS (
  SELECT unnest(aggregates) AS a, generate_subscripts(aggregates, 1) AS pos FROM latest
), zoned AS (
  SELECT pos, a.hosts AS hosts,
         CASE WHEN regexp_matches(a.id, '^[^!]*!([^@]*)@(.*)$')
              THEN regexp_extract(a.id, '^[^!]*!([^@]*)@(.*)$', 1) ELSE a.availability_zone END AS zone
  FROM aggs
), hosts AS (
  SELECT pos, zone, split_part(unnest(hosts), '.', 1) AS host FROM zoned
  WHERE zone IS NOT NULL AND zone <> ''
), hz AS (
  SELECT host, zone FROM (SELECT *, row_number() OVER (PARTITION BY host ORDER BY pos DESC) AS rn
                          FROM hosts) WHERE rn = 1
)
SELECT project_id, uuid AS id, display_name AS name, vcpus, memory_mb AS memory, root_gb AS root,
       ephemeral_gb AS ephemeral, instance_type_id AS flavour, user_id AS created_by,
       created_at AS created, deleted_at AS deleted, deleted = 0 AS active, cur.host AS hypervisor,
       hz.zone AS availability_zone, cell_name
FROM cur LEFT JOIN hz ON hz.host = cur.host

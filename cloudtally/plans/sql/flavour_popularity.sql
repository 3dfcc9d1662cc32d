-- Live instances and their capacity per flavour.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY extracted_at DESC) AS rn
                 FROM vm_instances) WHERE rn = 1
), live AS (SELECT * FROM cur WHERE deleted = 0 AND deleted_at IS NULL)
SELECT live.instance_type_id AS flavour_id, any_value(f.name) AS name,
       CAST(count(*) AS BIGINT) AS instances,
       CAST(sum(coalesce(live.vcpus, 0)) AS BIGINT) AS vcpus,
       CAST(sum(coalesce(live.memory_mb, 0)) AS BIGINT) AS memory
FROM live LEFT JOIN flavours f ON f.id = live.instance_type_id
GROUP BY live.instance_type_id

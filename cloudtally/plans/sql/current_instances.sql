-- Each instance's newest extracted row.
SELECT uuid, project_id, display_name, vcpus, memory_mb, root_gb, ephemeral_gb, instance_type_id,
       user_id, created_at, updated_at, deleted_at, deleted, host, availability_zone, cell_name,
       extracted_at
FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY extracted_at DESC) AS rn
      FROM vm_instances)
WHERE rn = 1

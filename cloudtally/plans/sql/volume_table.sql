-- Volumes with their greatest live attachment, by a correlated list scan.
SELECT id, project_id, display_name, size, created_at AS created, deleted_at AS deleted,
       coalesce(lower(attach_status) = 'attached', false) AS attached,
       (SELECT max(x.instance_uuid) FROM (SELECT unnest(attachments) AS x) WHERE x.deleted = 0)
         AS instance_uuid,
       availability_zone, deleted = 0 AS active
FROM volumes

-- Volumes live at the run or changed after the watermark
-- (watermark 2026-06-01 12:00:00, run clock 2026-07-01 00:00:00).
SELECT id, project_id, display_name, size, created_at AS created, deleted_at AS deleted,
       coalesce(lower(attach_status) = 'attached', false) AS attached,
       (SELECT max(x.instance_uuid) FROM (SELECT unnest(attachments) AS x) WHERE x.deleted = 0)
         AS instance_uuid,
       availability_zone, deleted = 0 AS active
FROM volumes
WHERE coalesce(deleted_at, TIMESTAMP '2026-07-01 00:00:00') > TIMESTAMP '2026-06-01 12:00:00'
   OR updated_at > TIMESTAMP '2026-06-01 12:00:00'

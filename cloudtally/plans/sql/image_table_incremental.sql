-- Images live at the run or changed after the watermark
-- (watermark 2026-06-01 12:00:00, run clock 2026-07-01 00:00:00).
SELECT id, owner AS project_id, name, size, status, is_public <> 0 AS public,
       created_at AS created, deleted_at AS deleted, deleted = 0 AS active
FROM images
WHERE coalesce(deleted_at, TIMESTAMP '2026-07-01 00:00:00') > TIMESTAMP '2026-06-01 12:00:00'
   OR updated_at > TIMESTAMP '2026-06-01 12:00:00'

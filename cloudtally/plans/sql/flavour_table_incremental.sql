-- Flavours live at the run or changed after the watermark
-- (watermark 2026-06-01 12:00:00, run clock 2026-07-01 00:00:00).
SELECT id, flavorid AS uuid, name, vcpus, memory_mb AS memory, root_gb AS root,
       ephemeral_gb AS ephemeral, is_public <> 0 AS public, deleted = 0 AS active
FROM flavours
WHERE coalesce(deleted_at, TIMESTAMP '2026-07-01 00:00:00') > TIMESTAMP '2026-06-01 12:00:00'
   OR updated_at > TIMESTAMP '2026-06-01 12:00:00'

-- The machine size catalogue.
SELECT id, flavorid AS uuid, name, vcpus, memory_mb AS memory, root_gb AS root,
       ephemeral_gb AS ephemeral, is_public <> 0 AS public, deleted = 0 AS active
FROM flavours

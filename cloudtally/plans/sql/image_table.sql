-- Images with owner as project.
SELECT id, owner AS project_id, name, size, status, is_public <> 0 AS public,
       created_at AS created, deleted_at AS deleted, deleted = 0 AS active
FROM images

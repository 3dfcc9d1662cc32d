-- Live images and their total bytes per project.
SELECT p.id AS project_id, CAST(count(i.id) AS BIGINT) AS images,
       CAST(coalesce(sum(coalesce(i.size, 0)), 0) AS BIGINT) AS image_bytes
FROM projects p
LEFT JOIN images i ON i.owner = p.id AND i.deleted = 0 AND i.deleted_at IS NULL
GROUP BY p.id

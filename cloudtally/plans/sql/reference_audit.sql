-- Every link checked by itself against the ids of the table it refers to.
WITH refs AS (
    SELECT 'role' AS t, 'project' AS c, 'project' AS parent, project AS value FROM {role_table}
    UNION ALL SELECT 'role', 'user', 'user', "user" FROM {role_table}
    UNION ALL SELECT 'user', 'default_project', 'project', default_project FROM {user_table}
    UNION ALL SELECT 'instance', 'project_id', 'project', project_id FROM {instance_table}
    UNION ALL SELECT 'instance', 'created_by', 'user', created_by FROM {instance_table}
    UNION ALL SELECT 'instance', 'flavour', 'flavour', CAST(flavour AS VARCHAR) FROM {instance_table}
    UNION ALL SELECT 'volume', 'project_id', 'project', project_id FROM {volume_table}
    UNION ALL SELECT 'volume', 'instance_uuid', 'instance', instance_uuid FROM {volume_table}
    UNION ALL SELECT 'image', 'project_id', 'project', project_id FROM {image_table}
    UNION ALL SELECT 'allocation', 'project_id', 'project', project_id FROM {allocation_table}
), ids AS (
    SELECT 'project' AS parent, id FROM projects
    UNION ALL SELECT 'user', id FROM {user_table}
    UNION ALL SELECT 'flavour', CAST(id AS VARCHAR) FROM {flavour_table}
    UNION ALL SELECT 'instance', id FROM {instance_table}
)
SELECT t AS table_name, c AS column_name, value, count(*) AS row_count
FROM refs
WHERE value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ids WHERE ids.parent = refs.parent AND ids.id = refs.value)
GROUP BY ALL

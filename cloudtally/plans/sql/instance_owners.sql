-- Projects owning instances among current rows, deleted instances included.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY extracted_at DESC) AS rn
                 FROM vm_instances) WHERE rn = 1
)
SELECT project_id, CAST(count(*) AS BIGINT) AS instances
FROM cur WHERE project_id IS NOT NULL GROUP BY project_id

-- The request each non-personal project names in its extra JSON.
WITH ptr AS (
  SELECT id AS project_id,
    CASE WHEN NOT json_valid(extra) THEN NULL
         WHEN json_type(extra, '$.allocation_id') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract(extra, '$.allocation_id') AS BIGINT)
         WHEN json_type(extra, '$.allocation_id') = 'VARCHAR'
              AND regexp_matches(json_extract_string(extra, '$.allocation_id'), '^[0-9]+$')
           THEN TRY_CAST(json_extract_string(extra, '$.allocation_id') AS BIGINT)
    END AS allocation_id
  FROM projects
  WHERE NOT starts_with(lower(name), 'pt-') AND contains(lower(extra), 'allocation_id')
)
SELECT * FROM ptr

-- One awarded request per project (pointed-to first, then earliest modified, then smallest id),
-- plus every request without a project.
WITH cand AS (
  SELECT id, nullif(project_id, '') AS project_id, project_name, contact_email, approver_email,
         list_min(list_transform(investigators, lambda x: x.email)) AS chief_investigator,
         status, start_date, end_date, modified_time, field_of_research_1, for_percentage_1,
         field_of_research_2, for_percentage_2, field_of_research_3, for_percentage_3,
         funding_national_percent AS funding_national, funding_node
  FROM allocation_requests
  WHERE parent_request_id IS NULL AND upper(status) IN ('A', 'X', 'J')
), ptr AS (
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
),
ranked AS (
  SELECT c.*, row_number() OVER (
      PARTITION BY c.project_id
      ORDER BY coalesce(p.allocation_id = c.id, false) DESC, c.modified_time ASC NULLS FIRST, c.id ASC
    ) AS rn
  FROM cand c LEFT JOIN ptr p ON p.project_id = c.project_id
  WHERE c.project_id IS NOT NULL
)
SELECT id, project_id, project_name, contact_email, approver_email, chief_investigator, status,
       start_date, end_date, modified_time, field_of_research_1, for_percentage_1,
       field_of_research_2, for_percentage_2, field_of_research_3, for_percentage_3,
       funding_national, funding_node FROM ranked WHERE rn = 1
UNION ALL
SELECT id, project_id, project_name, contact_email, approver_email, chief_investigator, status,
       start_date, end_date, modified_time, field_of_research_1, for_percentage_1,
       field_of_research_2, for_percentage_2, field_of_research_3, for_percentage_3,
       funding_national, funding_node FROM cand WHERE project_id IS NULL

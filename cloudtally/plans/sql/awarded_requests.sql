-- Awarded top-level requests with their chief investigator.
WITH cand AS (
  SELECT id, nullif(project_id, '') AS project_id, project_name, contact_email, approver_email,
         list_min(list_transform(investigators, lambda x: x.email)) AS chief_investigator,
         status, start_date, end_date, modified_time, field_of_research_1, for_percentage_1,
         field_of_research_2, for_percentage_2, field_of_research_3, for_percentage_3,
         funding_national_percent AS funding_national, funding_node
  FROM allocation_requests
  WHERE parent_request_id IS NULL AND upper(status) IN ('A', 'X', 'J')
)
SELECT * FROM cand

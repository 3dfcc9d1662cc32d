-- Host groups over every successful poll, values from each (id, zone)'s latest listing.
WITH polls AS (
  SELECT DISTINCT snapshot_at, aggregates FROM compute_listings WHERE aggregates IS NOT NULL
), aggs AS (
  SELECT snapshot_at, unnest(aggregates) AS a, generate_subscripts(aggregates, 1) AS pos FROM polls
), shaped AS (
  SELECT snapshot_at, pos,
         CASE WHEN regexp_matches(a.id, '^[^!]*!([^@]*)@(.*)$')
              THEN TRY_CAST(regexp_extract(a.id, '^[^!]*!([^@]*)@(.*)$', 2) AS INTEGER)
              ELSE TRY_CAST(a.id AS INTEGER) END AS id,
         CASE WHEN regexp_matches(a.id, '^[^!]*!([^@]*)@(.*)$')
              THEN regexp_extract(a.id, '^[^!]*!([^@]*)@(.*)$', 1) ELSE a.availability_zone END AS zone,
         a.name AS name, a.created_at AS created, a.deleted_at AS deleted,
         NOT coalesce(a.deleted, false) AS active
  FROM aggs
)
SELECT id, zone AS availability_zone, name, created, deleted, active
FROM (SELECT *, row_number() OVER (PARTITION BY id, zone ORDER BY snapshot_at DESC, pos DESC) AS rn
      FROM shaped)
WHERE rn = 1

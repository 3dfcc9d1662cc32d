-- One row per successful poll, aggregate position and host.
WITH recs AS (
  SELECT DISTINCT snapshot_at, aggregates FROM compute_listings WHERE aggregates IS NOT NULL
), aggs AS (
  SELECT snapshot_at, unnest(aggregates) AS a, generate_subscripts(aggregates, 1) - 1 AS position
  FROM recs
)
SELECT DISTINCT snapshot_at, CAST(position AS INTEGER) AS position,
       CASE WHEN regexp_matches(a.id, '^[^!]*!([^@]*)@(.*)$')
            THEN TRY_CAST(regexp_extract(a.id, '^[^!]*!([^@]*)@(.*)$', 2) AS INTEGER)
            ELSE TRY_CAST(a.id AS INTEGER) END AS id,
       CASE WHEN regexp_matches(a.id, '^[^!]*!([^@]*)@(.*)$')
            THEN regexp_extract(a.id, '^[^!]*!([^@]*)@(.*)$', 1) ELSE a.availability_zone END
         AS availability_zone,
       a.name AS aggregate_name, a.deleted AS deleted,
       split_part(unnest(a.hosts), '.', 1) AS host
FROM aggs

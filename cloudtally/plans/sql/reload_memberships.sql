-- Memberships of the newest listing only.
WITH latest AS (
  SELECT * FROM compute_listings
  WHERE snapshot_at = (SELECT max(snapshot_at) FROM compute_listings) LIMIT 1
), aggs AS (
  SELECT unnest(aggregates) AS a FROM latest
), shaped AS (
  SELECT a.hosts AS hosts,
         CASE WHEN regexp_matches(a.id, '^[^!]*!([^@]*)@(.*)$')
              THEN TRY_CAST(regexp_extract(a.id, '^[^!]*!([^@]*)@(.*)$', 2) AS INTEGER)
              ELSE TRY_CAST(a.id AS INTEGER) END AS id,
         CASE WHEN regexp_matches(a.id, '^[^!]*!([^@]*)@(.*)$')
              THEN regexp_extract(a.id, '^[^!]*!([^@]*)@(.*)$', 1) ELSE a.availability_zone END AS zone
  FROM aggs
)
SELECT DISTINCT id, zone AS availability_zone, split_part(unnest(hosts), '.', 1) AS host
FROM shaped WHERE zone IS NOT NULL AND zone <> ''

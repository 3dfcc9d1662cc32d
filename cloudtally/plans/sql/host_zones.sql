-- Host-to-zone map of the newest listing: the last zoned aggregate listing a host wins.
WITH latest AS (
  SELECT * FROM compute_listings
  WHERE snapshot_at = (SELECT max(snapshot_at) FROM compute_listings) LIMIT 1
), aggs AS (
  SELECT unnest(aggregates) AS a, generate_subscripts(aggregates, 1) AS pos FROM latest
), zoned AS (
  SELECT pos, a.hosts AS hosts,
         CASE WHEN regexp_matches(a.id, '^[^!]*!([^@]*)@(.*)$')
              THEN regexp_extract(a.id, '^[^!]*!([^@]*)@(.*)$', 1) ELSE a.availability_zone END AS zone
  FROM aggs
), hosts AS (
  SELECT pos, zone, split_part(unnest(hosts), '.', 1) AS host FROM zoned
  WHERE zone IS NOT NULL AND zone <> ''
)
SELECT host, zone AS availability_zone
FROM (SELECT *, row_number() OVER (PARTITION BY host ORDER BY pos DESC) AS rn FROM hosts)
WHERE rn = 1

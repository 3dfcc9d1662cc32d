-- Membership presence by poll sequence number: active when listed in the last
-- successful poll, else last seen at the poll after its last listing.
WITH polls AS (
  SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS seq
  FROM (SELECT DISTINCT snapshot_at FROM compute_listings WHERE aggregates IS NOT NULL)
), recs AS (
  SELECT DISTINCT c.snapshot_at, c.aggregates FROM compute_listings c WHERE aggregates IS NOT NULL
), aggs AS (
  SELECT snapshot_at, unnest(aggregates) AS a FROM recs
), shaped AS (
  SELECT snapshot_at, a.hosts AS hosts,
         CASE WHEN regexp_matches(a.id, '^[^!]*!([^@]*)@(.*)$')
              THEN TRY_CAST(regexp_extract(a.id, '^[^!]*!([^@]*)@(.*)$', 2) AS INTEGER)
              ELSE TRY_CAST(a.id AS INTEGER) END AS id,
         CASE WHEN regexp_matches(a.id, '^[^!]*!([^@]*)@(.*)$')
              THEN regexp_extract(a.id, '^[^!]*!([^@]*)@(.*)$', 1) ELSE a.availability_zone END AS zone
  FROM aggs
), members AS (
  SELECT DISTINCT snapshot_at, id, zone, split_part(unnest(hosts), '.', 1) AS host
  FROM shaped WHERE zone IS NOT NULL AND zone <> ''
), last_seq AS (
  SELECT id, zone, host, max(p.seq) AS s
  FROM members m JOIN polls p ON p.snapshot_at = m.snapshot_at
  GROUP BY id, zone, host
)
SELECT l.id, l.zone AS availability_zone, l.host,
       CASE WHEN l.s = (SELECT max(seq) FROM polls) THEN p1.snapshot_at ELSE p2.snapshot_at END AS last_seen,
       l.s = (SELECT max(seq) FROM polls) AS active
FROM last_seq l
JOIN polls p1 ON p1.seq = l.s
LEFT JOIN polls p2 ON p2.seq = l.s + 1

-- Bounds of every distinct grid reference in the run log and the cell table.
WITH refs AS (SELECT chunk_ref AS ref FROM ingest_log UNION SELECT bng_ref AS ref FROM cell_embeddings),
m AS (
  SELECT ref,
         regexp_full_match(ref, '[A-HJ-Z]{2}([0-9][0-9]){0,5}(SW|SE|NW|NE)?') AS ok,
         instr('ABCDEFGHJKLMNOPQRSTUVWXYZ', substr(ref, 1, 1)) - 1 AS p1,
         instr('ABCDEFGHJKLMNOPQRSTUVWXYZ', substr(ref, 2, 1)) - 1 AS p2,
         regexp_extract(ref, '^[A-Z]{2}([0-9]*)', 1) AS digits,
         regexp_extract(ref, '(SW|SE|NW|NE)$', 1) AS q
  FROM refs
), g AS (
  SELECT ref, ok, p1, digits, q,
         5 * ((p1 % 5) - 2) + (p2 % 5) AS x,
         19 - (5 * (p1 // 5) + (p2 // 5)) AS hn,
         len(digits) // 2 AS k
  FROM m
), h AS (
  SELECT *, pow(10.0, 5 - k) AS res,
         CASE WHEN k > 0 THEN CAST(substr(digits, 1, k) AS BIGINT) ELSE 0 END AS de,
         CASE WHEN k > 0 THEN CAST(substr(digits, k + 1, k) AS BIGINT) ELSE 0 END AS dn
  FROM g WHERE ok
), s AS (
  SELECT *, CASE WHEN q <> '' THEN res / 2 ELSE res END AS size FROM h
), b AS (
  SELECT ref,
         ok AND p1 % 5 IN (2, 3) AND x BETWEEN 0 AND 6 AND hn BETWEEN 0 AND 12 AND size >= 1 AND size = floor(size) AS valid,
         x * 100000 + de * res + CASE WHEN q IN ('SE', 'NE') THEN size ELSE 0 END AS minx,
         hn * 100000 + dn * res + CASE WHEN q IN ('NW', 'NE') THEN size ELSE 0 END AS miny,
         size
  FROM s
)
SELECT r.ref,
       CASE WHEN b.valid THEN CAST(b.minx AS INTEGER) END AS minx,
       CASE WHEN b.valid THEN CAST(b.miny AS INTEGER) END AS miny,
       CASE WHEN b.valid THEN CAST(b.minx + b.size AS INTEGER) END AS maxx,
       CASE WHEN b.valid THEN CAST(b.miny + b.size AS INTEGER) END AS maxy,
       CASE WHEN b.valid THEN CAST(b.size AS INTEGER) END AS size
FROM refs r LEFT JOIN b USING (ref)

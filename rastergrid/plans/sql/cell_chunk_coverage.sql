-- Distinct cells per 10 km square and year, coverage and the cells' south-west extent.
WITH c AS (
  SELECT bng_ref, year,
         instr('ABCDEFGHJKLMNOPQRSTUVWXYZ', substr(bng_ref, 1, 1)) - 1 AS p1,
         instr('ABCDEFGHJKLMNOPQRSTUVWXYZ', substr(bng_ref, 2, 1)) - 1 AS p2
  FROM cell_embeddings
), g AS (
  SELECT bng_ref, year,
         (5 * ((p1 % 5) - 2) + (p2 % 5)) * 100000 + CAST(substr(bng_ref, 3, 4) AS INTEGER) * 10 AS e,
         (19 - (5 * (p1 // 5) + (p2 // 5))) * 100000 + CAST(substr(bng_ref, 7, 4) AS INTEGER) * 10 AS n
  FROM c
)
SELECT substr(bng_ref, 1, 3) || substr(bng_ref, 7, 1) AS chunk_ref, year,
       count(DISTINCT bng_ref) AS cells, count(DISTINCT bng_ref) / 1000000.0 AS coverage,
       min(e) AS emin, max(e) AS emax, min(n) AS nmin, max(n) AS nmax
FROM g GROUP BY 1, 2

-- Mean cosine similarity of each cell-year to its edge neighbours of the same year.
WITH c AS (
  SELECT bng_ref, year, vector,
         instr('ABCDEFGHJKLMNOPQRSTUVWXYZ', substr(bng_ref, 1, 1)) - 1 AS p1,
         instr('ABCDEFGHJKLMNOPQRSTUVWXYZ', substr(bng_ref, 2, 1)) - 1 AS p2
  FROM (__cell_vectors__)
), v AS (
  SELECT bng_ref, year, vector,
         (5 * ((p1 % 5) - 2) + (p2 % 5)) * 100000 + CAST(substr(bng_ref, 3, 4) AS INTEGER) * 10 AS e,
         (19 - (5 * (p1 // 5) + (p2 // 5))) * 100000 + CAST(substr(bng_ref, 7, 4) AS INTEGER) * 10 AS n
  FROM c
), pairs AS (
  SELECT a.bng_ref, a.year, a.vector AS u, b.vector AS x FROM v a JOIN v b ON a.year = b.year AND b.e = a.e + 10 AND b.n = a.n
  UNION ALL
  SELECT a.bng_ref, a.year, a.vector, b.vector FROM v a JOIN v b ON a.year = b.year AND b.e = a.e - 10 AND b.n = a.n
  UNION ALL
  SELECT a.bng_ref, a.year, a.vector, b.vector FROM v a JOIN v b ON a.year = b.year AND b.n = a.n + 10 AND b.e = a.e
  UNION ALL
  SELECT a.bng_ref, a.year, a.vector, b.vector FROM v a JOIN v b ON a.year = b.year AND b.n = a.n - 10 AND b.e = a.e
), s AS (
  SELECT bng_ref, year, u, x, list_filter(range(1, 65), lambda i: u[i] IS NOT NULL AND x[i] IS NOT NULL) AS idx FROM pairs
), t AS (
  SELECT bng_ref, year, len(idx) AS k,
         list_sum(list_transform(idx, lambda i: u[i] * x[i])) AS dot,
         list_sum(list_transform(idx, lambda i: u[i] * u[i])) AS uu,
         list_sum(list_transform(idx, lambda i: x[i] * x[i])) AS xx
  FROM s
), sims AS (
  SELECT bng_ref, year, CASE WHEN k > 0 AND uu > 0 AND xx > 0 THEN dot / (sqrt(uu) * sqrt(xx)) END AS sim FROM t
)
SELECT v.bng_ref, v.year, CAST(count(sims.bng_ref) AS INTEGER) AS neighbours, avg(sims.sim) AS similarity
FROM v LEFT JOIN sims USING (bng_ref, year)
GROUP BY v.bng_ref, v.year

-- Cosine similarity of each cell's vector with its next later year's, over bands present in both.
WITH v AS (SELECT bng_ref, year, vector FROM (__cell_vectors__)),
p AS (
  SELECT bng_ref, year AS year_from, lead(year) OVER w AS year_to, vector AS u, lead(vector) OVER w AS x
  FROM v WINDOW w AS (PARTITION BY bng_ref ORDER BY year)
), s AS (
  SELECT bng_ref, year_from, year_to,
         list_filter(range(1, 65), lambda i: u[i] IS NOT NULL AND x[i] IS NOT NULL) AS idx, u, x
  FROM p WHERE year_to IS NOT NULL
), t AS (
  SELECT bng_ref, year_from, year_to, len(idx) AS n,
         list_sum(list_transform(idx, lambda i: u[i] * x[i])) AS dot,
         list_sum(list_transform(idx, lambda i: u[i] * u[i])) AS uu,
         list_sum(list_transform(idx, lambda i: x[i] * x[i])) AS xx
  FROM s
), c AS (
  SELECT bng_ref, year_from, year_to,
         CASE WHEN n > 0 AND uu > 0 AND xx > 0 THEN dot / (sqrt(uu) * sqrt(xx)) END AS similarity
  FROM t
)
SELECT bng_ref, year_from, year_to, similarity, similarity < 0.5 AS changed FROM c

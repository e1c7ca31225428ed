-- The ten cells of each year most similar to cell TQ30008000's vector of that year.
WITH v AS (SELECT bng_ref, year, vector FROM (__cell_vectors__)),
q AS (SELECT year, vector AS qv FROM v WHERE bng_ref = 'TQ30008000'),
s AS (
  SELECT v.year, v.bng_ref, v.vector AS u, q.qv AS x,
         list_filter(range(1, 65), lambda i: v.vector[i] IS NOT NULL AND q.qv[i] IS NOT NULL) AS idx
  FROM v JOIN q USING (year) WHERE v.bng_ref <> 'TQ30008000'
), t AS (
  SELECT year, bng_ref, len(idx) AS n,
         list_sum(list_transform(idx, lambda i: u[i] * x[i])) AS dot,
         list_sum(list_transform(idx, lambda i: u[i] * u[i])) AS uu,
         list_sum(list_transform(idx, lambda i: x[i] * x[i])) AS xx
  FROM s
), c AS (
  SELECT year, bng_ref, dot / (sqrt(uu) * sqrt(xx)) AS similarity FROM t WHERE n > 0 AND uu > 0 AND xx > 0
), r AS (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY similarity DESC, bng_ref) AS INTEGER) AS rank, bng_ref, similarity FROM c
)
SELECT * FROM r WHERE rank <= 10

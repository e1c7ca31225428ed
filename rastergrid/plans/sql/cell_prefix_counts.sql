-- Rows, distinct cells and share of the year's rows per 100 km square and year.
WITH p AS (
  SELECT substr(bng_ref, 1, 2) AS prefix, year, count(*) AS rows, count(DISTINCT bng_ref) AS cells
  FROM cell_embeddings GROUP BY 1, 2
)
SELECT prefix, year, rows, cells, rows / sum(rows) OVER (PARTITION BY year) AS share FROM p

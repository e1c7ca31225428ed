-- Rows and distinct cells per year, and in total (NULL year).
SELECT year, count(*) AS rows, count(DISTINCT bng_ref) AS cells FROM cell_embeddings GROUP BY year
UNION ALL
SELECT NULL AS year, count(*) AS rows, count(DISTINCT bng_ref) AS cells FROM cell_embeddings

-- Count, mean, population standard deviation, min and max of each band's values per year.
WITH v AS (SELECT * FROM (__cell_vectors__)),
e AS (SELECT year, unnest(range(64)) AS band, unnest(vector) AS value FROM v),
s AS (
  SELECT year, band, count(value) AS n, avg(value) AS mean, stddev_pop(value) AS stddev, min(value) AS min, max(value) AS max
  FROM e GROUP BY year, band
)
SELECT y.year, CAST(b.band AS INTEGER) AS band, coalesce(s.n, 0) AS n,
       CASE WHEN s.n > 0 THEN s.mean END AS mean, CASE WHEN s.n > 0 THEN s.stddev END AS stddev,
       s.min, s.max
FROM (SELECT DISTINCT year FROM v) y CROSS JOIN (SELECT unnest(range(64)) AS band) b
LEFT JOIN s ON s.year = y.year AND s.band = b.band

-- The twenty 10 km squares and years with the largest share of cells changed since the year before.
WITH p AS (
  SELECT substr(bng_ref, 1, 3) || substr(bng_ref, 7, 1) AS chunk_ref, year_to, changed
  FROM (__cell_year_change__) WHERE year_to = year_from + 1 AND similarity IS NOT NULL
), s AS (
  SELECT chunk_ref, year_to, count(*) AS pairs, count(*) FILTER (WHERE changed) AS changed
  FROM p GROUP BY 1, 2 HAVING count(*) >= 100
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY changed / pairs DESC, pairs DESC, chunk_ref, year_to) AS INTEGER) AS rank,
         chunk_ref, year_to, pairs, changed, changed / pairs AS share
  FROM s
)
SELECT * FROM r WHERE rank <= 20

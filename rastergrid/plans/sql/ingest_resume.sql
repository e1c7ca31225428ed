-- Work items of valid requests not yet done, with attempts and latest status.
WITH v AS (SELECT * FROM (__ingest_request_validation__) WHERE valid AND chunk_size IN (1000, 5000, 10000, 50000, 100000)),
sq AS (
  SELECT request_id, years, chunk_size AS s, x, y
  FROM v,
       LATERAL (SELECT unnest(range(CAST(floor(minx / chunk_size) * chunk_size AS BIGINT), maxx, chunk_size)) AS x),
       LATERAL (SELECT unnest(range(CAST(floor(miny / chunk_size) * chunk_size AS BIGINT), maxy, chunk_size)) AS y)
), refs AS (
  SELECT request_id, years, s, x, y,
         19 - y // 100000 AS gy, x // 100000 AS gx
  FROM sq
), named AS (
  SELECT request_id, years, s, x, y,
         substr('ABCDEFGHJKLMNOPQRSTUVWXYZ', CAST(gy - gy % 5 + (gx + 10) // 5 + 1 AS INTEGER), 1)
         || substr('ABCDEFGHJKLMNOPQRSTUVWXYZ', CAST((5 * gy) % 25 + gx % 5 + 1 AS INTEGER), 1) AS letters
  FROM refs
), items AS (
  SELECT request_id,
         CASE s
           WHEN 100000 THEN letters
           WHEN 10000 THEN letters || CAST((x % 100000) // 10000 AS VARCHAR) || CAST((y % 100000) // 10000 AS VARCHAR)
           WHEN 1000 THEN letters || lpad(CAST((x % 100000) // 1000 AS VARCHAR), 2, '0') || lpad(CAST((y % 100000) // 1000 AS VARCHAR), 2, '0')
           WHEN 5000 THEN letters || CAST((x % 100000) // 10000 AS VARCHAR) || CAST((y % 100000) // 10000 AS VARCHAR)
                          || CASE WHEN y % 10000 >= 5000 THEN 'N' ELSE 'S' END || CASE WHEN x % 10000 >= 5000 THEN 'E' ELSE 'W' END
           WHEN 50000 THEN letters || CASE WHEN y % 100000 >= 50000 THEN 'N' ELSE 'S' END || CASE WHEN x % 100000 >= 50000 THEN 'E' ELSE 'W' END
         END AS chunk_ref,
         unnest(years) AS year
  FROM named
), a AS (SELECT DISTINCT ON (run_id) * FROM ingest_log),
st AS (
  SELECT request_id, chunk_ref, year, count(*) AS attempts,
         bool_or(status IN ('succeeded', 'no_tiles', 'no_data')) AS done,
         arg_max(status, (started_at, run_id)) AS last_status
  FROM a GROUP BY 1, 2, 3
)
SELECT i.request_id, i.chunk_ref, i.year, CAST(coalesce(st.attempts, 0) AS INTEGER) AS attempts, st.last_status
FROM items i LEFT JOIN st USING (request_id, chunk_ref, year)
WHERE NOT coalesce(st.done, false)

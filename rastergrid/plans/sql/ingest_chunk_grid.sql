-- Grid squares of each valid request with reference, bounds, size and north-up affine.
WITH v AS (SELECT * FROM (__ingest_request_validation__) WHERE valid AND chunk_size IN (1000, 5000, 10000, 50000, 100000)),
sq AS (
  SELECT request_id, chunk_size AS s, x, y
  FROM v,
       LATERAL (SELECT unnest(range(CAST(floor(minx / chunk_size) * chunk_size AS BIGINT), maxx, chunk_size)) AS x),
       LATERAL (SELECT unnest(range(CAST(floor(miny / chunk_size) * chunk_size AS BIGINT), maxy, chunk_size)) AS y)
), named AS (
  SELECT request_id, s, x, y,
         substr('ABCDEFGHJKLMNOPQRSTUVWXYZ', CAST((19 - y // 100000) - (19 - y // 100000) % 5 + (x // 100000 + 10) // 5 + 1 AS INTEGER), 1)
         || substr('ABCDEFGHJKLMNOPQRSTUVWXYZ', CAST((5 * (19 - y // 100000)) % 25 + (x // 100000) % 5 + 1 AS INTEGER), 1) AS letters
  FROM sq
)
SELECT request_id,
       CASE s
         WHEN 100000 THEN letters
         WHEN 10000 THEN letters || CAST((x % 100000) // 10000 AS VARCHAR) || CAST((y % 100000) // 10000 AS VARCHAR)
         WHEN 1000 THEN letters || lpad(CAST((x % 100000) // 1000 AS VARCHAR), 2, '0') || lpad(CAST((y % 100000) // 1000 AS VARCHAR), 2, '0')
         WHEN 5000 THEN letters || CAST((x % 100000) // 10000 AS VARCHAR) || CAST((y % 100000) // 10000 AS VARCHAR)
                        || CASE WHEN y % 10000 >= 5000 THEN 'N' ELSE 'S' END || CASE WHEN x % 10000 >= 5000 THEN 'E' ELSE 'W' END
         WHEN 50000 THEN letters || CASE WHEN y % 100000 >= 50000 THEN 'N' ELSE 'S' END || CASE WHEN x % 100000 >= 50000 THEN 'E' ELSE 'W' END
       END AS chunk_ref,
       CAST(x AS INTEGER) AS minx, CAST(y AS INTEGER) AS miny, CAST(x + s AS INTEGER) AS maxx, CAST(y + s AS INTEGER) AS maxy,
       CAST(s // 10 AS INTEGER) AS pixels,
       10.0::DOUBLE AS a, 0.0::DOUBLE AS b, CAST(x AS DOUBLE) AS c, 0.0::DOUBLE AS d, -10.0::DOUBLE AS e, CAST(y + s AS DOUBLE) AS f
FROM named

-- Squares, years, work items and row ceiling of each valid request, from its parsed settings.
WITH v AS (
  SELECT * FROM (__ingest_request_validation__) WHERE valid
)
SELECT request_id,
       CAST(CASE WHEN chunk_size IN (1000, 5000, 10000, 50000, 100000)
            THEN ceil((maxx - floor(minx / chunk_size) * chunk_size) / chunk_size)
               * ceil((maxy - floor(miny / chunk_size) * chunk_size) / chunk_size) ELSE 0 END AS BIGINT) AS chunks,
       CAST(len(years) AS INTEGER) AS years,
       CAST(chunks * len(years) AS BIGINT) AS work_items,
       CAST(chunks * len(years) * (chunk_size // 10) * (chunk_size // 10) AS BIGINT) AS row_ceiling
FROM v

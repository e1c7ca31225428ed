-- Square-years whose latest successful row count differs from the distinct cells stored.
WITH a AS (SELECT DISTINCT ON (run_id) * FROM ingest_log),
ok AS (
  SELECT chunk_ref, year, arg_max(rows_written, (started_at, run_id)) AS claimed
  FROM a WHERE status = 'succeeded' AND regexp_full_match(chunk_ref, '[A-HJ-Z]{2}[0-9]{2}')
  GROUP BY chunk_ref, year
), stored AS (
  SELECT substr(bng_ref, 1, 3) || substr(bng_ref, 7, 1) AS chunk_ref, CAST(year AS INTEGER) AS year,
         count(DISTINCT bng_ref) AS stored
  FROM cell_embeddings GROUP BY 1, 2
)
SELECT o.chunk_ref, o.year, CAST(o.claimed AS BIGINT) AS claimed, CAST(coalesce(s.stored, 0) AS BIGINT) AS stored
FROM ok o LEFT JOIN stored s USING (chunk_ref, year)
WHERE o.claimed IS DISTINCT FROM coalesce(s.stored, 0)

-- Failed attempts, and whether a later attempt of the same work item retried or recovered them.
WITH a AS (SELECT DISTINCT ON (run_id) * FROM ingest_log)
SELECT f.run_id, f.request_id, f.chunk_ref, f.year, f.error, f.started_at,
       EXISTS (SELECT 1 FROM a l WHERE l.request_id = f.request_id AND l.chunk_ref = f.chunk_ref AND l.year = f.year
               AND (l.started_at > f.started_at OR (l.started_at = f.started_at AND l.run_id > f.run_id))) AS retried,
       EXISTS (SELECT 1 FROM a l WHERE l.request_id = f.request_id AND l.chunk_ref = f.chunk_ref AND l.year = f.year
               AND (l.started_at > f.started_at OR (l.started_at = f.started_at AND l.run_id > f.run_id))
               AND l.status IN ('succeeded', 'no_tiles', 'no_data')) AS recovered
FROM a f WHERE f.status = 'failed'

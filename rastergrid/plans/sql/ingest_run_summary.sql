-- Progress of each valid request: items done, failed, running, untried, attempts, rows and span.
WITH items AS (SELECT request_id, chunk_ref, year FROM (__ingest_work_items__)),
a AS (SELECT DISTINCT ON (run_id) * FROM ingest_log),
st AS (
  SELECT request_id, chunk_ref, year, count(*) AS attempts,
         bool_or(status IN ('succeeded', 'no_tiles', 'no_data')) AS done,
         arg_max(status, (started_at, run_id)) AS last_status,
         arg_max(rows_written, (started_at, run_id)) FILTER (WHERE status = 'succeeded') AS success_rows
  FROM a GROUP BY 1, 2, 3
), per_item AS (
  SELECT i.request_id, count(*) AS items,
         count(*) FILTER (WHERE st.done) AS done,
         count(*) FILTER (WHERE NOT st.done AND st.last_status = 'failed') AS failed,
         count(*) FILTER (WHERE NOT st.done AND st.last_status = 'running') AS running,
         count(*) FILTER (WHERE st.attempts IS NULL) AS untried,
         sum(CASE WHEN st.done THEN coalesce(st.success_rows, 0) END) AS rows_written
  FROM items i LEFT JOIN st USING (request_id, chunk_ref, year) GROUP BY i.request_id
), per_request AS (
  SELECT request_id, count(*) AS attempts, min(started_at) AS first_started, max(finished_at) AS last_finished
  FROM a GROUP BY request_id
)
SELECT v.request_id,
       CAST(coalesce(p.items, 0) AS INTEGER) AS items, CAST(coalesce(p.done, 0) AS INTEGER) AS done,
       CAST(coalesce(p.failed, 0) AS INTEGER) AS failed, CAST(coalesce(p.running, 0) AS INTEGER) AS running,
       CAST(coalesce(p.untried, 0) AS INTEGER) AS untried, CAST(coalesce(r.attempts, 0) AS INTEGER) AS attempts,
       CAST(coalesce(p.rows_written, 0) AS BIGINT) AS rows_written, r.first_started, r.last_finished
FROM (SELECT request_id FROM (__ingest_request_validation__) WHERE valid) v
LEFT JOIN per_item p USING (request_id) LEFT JOIN per_request r USING (request_id)

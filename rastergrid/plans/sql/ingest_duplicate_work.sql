-- Work that two or more valid requests would append to the same destination.
WITH w AS (
  SELECT wi.request_id, wi.chunk_ref, wi.year, v.destination, r.submitted_at
  FROM (__ingest_work_items__) wi
  JOIN (SELECT request_id, destination FROM (__ingest_request_validation__) WHERE valid) v USING (request_id)
  JOIN ingest_requests r USING (request_id)
  WHERE v.destination IS NOT NULL
)
SELECT destination, chunk_ref, year, CAST(count(DISTINCT request_id) AS INTEGER) AS requests,
       arg_min(request_id, (submitted_at, request_id)) AS first_request
FROM w GROUP BY destination, chunk_ref, year
HAVING count(DISTINCT request_id) >= 2

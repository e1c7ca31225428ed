-- One work item per valid request, grid square and distinct requested year.
SELECT g.request_id, g.chunk_ref, CAST(unnest(v.years) AS INTEGER) AS year, g.minx, g.miny, g.maxx, g.maxy
FROM (__ingest_chunk_grid__) g JOIN (SELECT request_id, years FROM (__ingest_request_validation__) WHERE valid) v USING (request_id)

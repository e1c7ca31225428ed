-- 100 km squares of each request's south-west and north-east corners (NULL off the grid).
WITH c AS (SELECT request_id, minx, miny, maxx, maxy FROM (__ingest_request_validation__) WHERE minx IS NOT NULL)
SELECT request_id,
  CASE WHEN minx >= 0 AND minx < 700000 AND miny >= 0 AND miny < 1300000 THEN
    substr('ABCDEFGHJKLMNOPQRSTUVWXYZ', CAST((19 - miny // 100000) - (19 - miny // 100000) % 5 + (minx // 100000 + 10) // 5 + 1 AS INTEGER), 1)
    || substr('ABCDEFGHJKLMNOPQRSTUVWXYZ', CAST((5 * (19 - miny // 100000)) % 25 + (minx // 100000) % 5 + 1 AS INTEGER), 1) END AS sw_prefix,
  CASE WHEN maxx >= 0 AND maxx < 700000 AND maxy >= 0 AND maxy < 1300000 THEN
    substr('ABCDEFGHJKLMNOPQRSTUVWXYZ', CAST((19 - maxy // 100000) - (19 - maxy // 100000) % 5 + (maxx // 100000 + 10) // 5 + 1 AS INTEGER), 1)
    || substr('ABCDEFGHJKLMNOPQRSTUVWXYZ', CAST((5 * (19 - maxy // 100000)) % 25 + (maxx // 100000) % 5 + 1 AS INTEGER), 1) END AS ne_prefix
FROM c

-- Parsed settings of each request, or the first rule it breaks.
WITH r AS (
  SELECT request_id, chunk_size, resampling, table_name, output_path,
         list_transform(string_split(regexp_replace(trim(bounds), '^,+|,+$', '', 'g'), ','), lambda p: trim(p)) AS bp,
         regexp_replace(trim(coalesce(years, '')), '^,+|,+$', '', 'g') AS ytext
  FROM ingest_requests
), s AS (
  SELECT *,
         len(list_filter(bp, lambda p: NOT regexp_full_match(p, '-?[0-9]+'))) = 0 AS bounds_ok,
         list_transform(bp, lambda p: TRY_CAST(p AS BIGINT)) AS nums,
         list_transform(string_split(ytext, ','), lambda p: trim(p)) AS yp,
         coalesce(chunk_size, 10000) AS cs
  FROM r
), t AS (
  SELECT *,
         bounds_ok AND len(bp) = 4 AS four,
         nums[1] AS x0, nums[2] AS y0, nums[3] AS x1, nums[4] AS y1,
         len(list_filter(yp, lambda p: NOT regexp_full_match(p, '-?[0-9]+') OR TRY_CAST(p AS INTEGER) IS NULL)) = 0 AS years_ok
  FROM s
), u AS (
  SELECT *,
    CASE
      WHEN NOT bounds_ok THEN 'bounds_unparsable'
      WHEN len(bp) <> 4 THEN 'bounds_count'
      WHEN x0 >= x1 OR y0 >= y1 THEN 'bounds_order'
      WHEN least(x0, x1) < 0 OR greatest(x0, x1) > 700000 OR least(y0, y1) < 0 OR greatest(y0, y1) > 1300000 THEN 'bounds_off_grid'
      WHEN ytext = '' THEN 'years_missing'
      WHEN NOT years_ok THEN 'years_unparsable'
      WHEN NOT (cs > 0 AND cs % 1000 = 0) THEN 'chunk_size'
    END AS reason
  FROM t
)
SELECT request_id, reason IS NULL AS valid, reason,
       CASE WHEN four THEN CAST(x0 AS INTEGER) END AS minx, CASE WHEN four THEN CAST(y0 AS INTEGER) END AS miny,
       CASE WHEN four THEN CAST(x1 AS INTEGER) END AS maxx, CASE WHEN four THEN CAST(y1 AS INTEGER) END AS maxy,
       CASE WHEN ytext <> '' AND years_ok THEN list_sort(list_distinct(list_transform(yp, lambda p: CAST(p AS INTEGER)))) END AS years,
       CAST(cs AS INTEGER) AS chunk_size,
       CASE WHEN resampling IN ('nearest', 'bilinear', 'cubic') THEN resampling ELSE 'nearest' END AS resampling,
       coalesce(table_name, output_path) AS destination
FROM u

-- Per tile: rows, repeats, positions, failed decodes, nodata shares and extent.
WITH pos AS (
  SELECT path, col, "row", count(*) AS rows, count(bands) AS valued,
         bool_or(bands IS NOT NULL AND len(list_filter(bands, lambda v: v <> -128)) = 0) AS all_nd,
         bool_or(bands IS NOT NULL AND list_contains(bands, -128) AND len(list_filter(bands, lambda v: v <> -128)) > 0) AS part_nd
  FROM tile_pixels GROUP BY path, col, "row"
), dist AS (
  SELECT path, count(*) AS distinct_rows FROM (SELECT DISTINCT path, col, "row", bands FROM tile_pixels) GROUP BY path
)
SELECT p.path, sum(rows) AS rows, sum(rows) - any_value(d.distinct_rows) AS repeats, count(*) AS pixels,
       count(*) FILTER (WHERE valued = 0) AS null_bands, count(*) FILTER (WHERE all_nd) AS all_nodata,
       count(*) FILTER (WHERE part_nd) AS partial_nodata,
       min(col) AS col_min, max(col) AS col_max, min("row") AS row_min, max("row") AS row_max
FROM pos p JOIN dist d USING (path) GROUP BY p.path

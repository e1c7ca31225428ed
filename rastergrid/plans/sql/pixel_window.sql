-- Pixel window of each EPSG:32630 tile covering the box (686000, 5680000, 696000, 5690000).
WITH t AS (SELECT * FROM (__catalog_normalise__) WHERE srid = 32630),
k AS (
  SELECT tile_id, path, width, height, a * e - b * d AS det, a, b, c, d, e, f FROM t
), corners AS (
  SELECT k.*, x, y FROM k, (VALUES (686000.0, 5680000.0), (696000.0, 5680000.0), (696000.0, 5690000.0), (686000.0, 5690000.0)) v(x, y)
), inv AS (
  SELECT tile_id, path, width, height,
         (e * (x - c) - b * (y - f)) / det AS fc, (a * (y - f) - d * (x - c)) / det AS fr
  FROM corners
), w AS (
  SELECT tile_id, path,
         greatest(0, CAST(trunc(min(fc)) AS BIGINT)) AS col_off, greatest(0, CAST(trunc(min(fr)) AS BIGINT)) AS row_off,
         least(any_value(width), CAST(ceil(max(fc)) AS BIGINT)) AS col_end, least(any_value(height), CAST(ceil(max(fr)) AS BIGINT)) AS row_end
  FROM inv GROUP BY tile_id, path
)
SELECT tile_id, CAST(col_off AS INTEGER) AS col_off, CAST(row_off AS INTEGER) AS row_off,
       CAST(col_end - col_off AS INTEGER) AS width_px, CAST(row_end - row_off AS INTEGER) AS height_px
FROM w WHERE col_end - col_off > 0 AND row_end - row_off > 0

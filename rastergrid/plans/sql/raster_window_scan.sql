-- Distinct pixels inside their tile's window for the box (686000, 5680000, 696000, 5690000) in EPSG:32630.
WITH w AS (
  SELECT n.path, x.col_off, x.row_off, x.width_px, x.height_px
  FROM (__pixel_window__) x JOIN (__catalog_normalise__) n USING (tile_id)
), p AS (SELECT DISTINCT path, col, "row", bands FROM tile_pixels)
SELECT p.path, p.col, p."row", p.bands
FROM p JOIN w USING (path)
WHERE p.col >= w.col_off AND p.col < w.col_off + w.width_px AND p."row" >= w.row_off AND p."row" < w.row_off + w.height_px

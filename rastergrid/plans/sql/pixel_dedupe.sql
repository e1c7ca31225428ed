-- One row per position whose non-null values agree and hold 64 bands.
SELECT path, col, "row", min(bands) AS bands, CAST(count(*) AS INTEGER) AS copies
FROM tile_pixels GROUP BY path, col, "row"
HAVING count(bands) > 0 AND count(DISTINCT bands) = 1 AND len(min(bands)) = 64

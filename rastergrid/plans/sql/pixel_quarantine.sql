-- Pixel positions set aside, one row per position and reason.
WITH pos AS (
  SELECT path, col, "row", CAST(count(*) AS INTEGER) AS rows, count(bands) AS valued,
         bool_or(bands IS NOT NULL AND len(bands) <> 64) AS bad_len, count(DISTINCT bands) AS variants
  FROM tile_pixels GROUP BY path, col, "row"
), known AS (SELECT DISTINCT path FROM (__catalog_normalise__))
SELECT path, col, "row", 'null_bands' AS reason, rows FROM pos WHERE valued < rows
UNION ALL
SELECT path, col, "row", 'wrong_length', rows FROM pos WHERE bad_len
UNION ALL
SELECT path, col, "row", 'conflict', rows FROM pos WHERE variants > 1
UNION ALL
SELECT path, col, "row", 'unknown_tile', rows FROM pos WHERE path NOT IN (SELECT path FROM known)

-- Pixel rows with at least one band holding data.
SELECT path, col, "row", bands FROM tile_pixels
WHERE bands IS NOT NULL AND len(list_filter(bands, lambda v: v <> -128)) > 0

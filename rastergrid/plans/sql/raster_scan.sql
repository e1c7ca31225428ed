-- Distinct pixels of known tiles with the tile's year and EPSG code and the pixel's native box.
WITH t AS (SELECT path, srid, year, a, b, c, d, e, f FROM (__catalog_normalise__)),
p AS (SELECT DISTINCT path, col, "row", bands FROM tile_pixels),
g AS (
  SELECT p.path, p.col, p."row", t.year, t.srid, p.bands,
         t.c + t.a * p.col + t.b * p."row" AS x0, t.f + t.d * p.col + t.e * p."row" AS y0,
         t.c + t.a * (p.col + 1) + t.b * (p."row" + 1) AS x1, t.f + t.d * (p.col + 1) + t.e * (p."row" + 1) AS y1
  FROM p JOIN t USING (path)
)
SELECT path, col, "row", year, srid, least(x0, x1) AS xmin, least(y0, y1) AS ymin, greatest(x0, x1) AS xmax,
       greatest(y0, y1) AS ymax, bands
FROM g

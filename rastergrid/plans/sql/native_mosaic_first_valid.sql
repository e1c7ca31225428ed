-- Per native place, the whole vector of the first tile by path holding data there.
WITH t AS (SELECT path, srid, year, a, b, c, d, e, f FROM (__catalog_normalise__)),
p AS (SELECT DISTINCT path, col, "row", bands FROM tile_pixels WHERE bands IS NOT NULL),
g AS (
  SELECT t.srid, t.year, t.c + t.a * (p.col + 0.5) + t.b * (p."row" + 0.5) AS x,
         t.f + t.d * (p.col + 0.5) + t.e * (p."row" + 0.5) AS y, p.path, p.bands,
         len(list_filter(p.bands, lambda v: v <> -128)) > 0 AS valid
  FROM p JOIN t USING (path)
)
SELECT srid, year, x, y,
       arg_min(path, (path, bands)) FILTER (WHERE valid) AS path,
       CAST(count(DISTINCT path) AS INTEGER) AS tiles,
       arg_min(bands, (path, bands)) FILTER (WHERE valid) AS bands
FROM g GROUP BY srid, year, x, y HAVING bool_or(valid)

-- Latest tiles per UTC year and EPSG code, and those whose bbox meets (-9, 49, 3, 61).
WITH latest AS (
  SELECT * FROM stac_items s
  WHERE NOT EXISTS (SELECT 1 FROM stac_items t WHERE t.id = s.id AND t.updated > s.updated)
), tiles AS (
  SELECT DISTINCT ON (id) id, CAST(year(datetime) AS INTEGER) AS year,
         coalesce(CAST(nullif(proj_epsg, 0) AS INTEGER), TRY_CAST(properties['proj:epsg'] AS INTEGER)) AS srid,
         bbox.xmax >= -9.0 AND bbox.xmin <= 3.0 AND bbox.ymax >= 49.0 AND bbox.ymin <= 61.0 AS gb
  FROM latest
)
SELECT year, srid, CAST(srid % 100 AS INTEGER) AS zone,
       CASE WHEN srid BETWEEN 32601 AND 32660 THEN 'N' WHEN srid BETWEEN 32701 AND 32760 THEN 'S' END AS hemisphere,
       count(*) AS tiles, count(*) FILTER (WHERE gb) AS gb_tiles
FROM tiles GROUP BY year, srid

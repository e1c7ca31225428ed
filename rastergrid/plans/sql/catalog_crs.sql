-- CRS of every row of both catalog forms, flagged where missing.
WITH rows AS (
  SELECT 'stac' AS source, id AS tile,
         'EPSG:' || coalesce(CAST(nullif(proj_epsg, 0) AS INTEGER), TRY_CAST(properties['proj:epsg'] AS INTEGER)) AS crs
  FROM stac_items
  UNION ALL
  SELECT 'index' AS source, path AS tile, crs FROM tile_index
)
SELECT source, tile, crs, CASE WHEN crs IS NULL THEN 'no_crs' END AS error FROM rows

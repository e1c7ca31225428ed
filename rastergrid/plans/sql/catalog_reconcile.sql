-- Tiles in only one catalog form, or whose EPSG codes disagree, by path and year.
WITH latest AS (
  SELECT * FROM stac_items s
  WHERE NOT EXISTS (SELECT 1 FROM stac_items t WHERE t.id = s.id AND t.updated > s.updated)
), one AS (SELECT DISTINCT ON (id) * FROM latest),
s AS (
  SELECT assets.data.href AS path, CAST(year(datetime) AS BIGINT) AS year,
         max(coalesce(CAST(nullif(proj_epsg, 0) AS INTEGER), TRY_CAST(properties['proj:epsg'] AS INTEGER))) AS stac_epsg
  FROM one GROUP BY 1, 2
), i AS (
  SELECT path, CAST(year AS BIGINT) AS year,
         max(TRY_CAST(nullif(regexp_extract(crs, '^[Ee][Pp][Ss][Gg]:([0-9]+)$', 1), '') AS INTEGER)) AS index_epsg
  FROM tile_index GROUP BY 1, 2
)
SELECT coalesce(s.path, i.path) AS path, coalesce(s.year, i.year) AS year,
       CASE WHEN s.path IS NOT NULL AND i.path IS NOT NULL THEN 'both' WHEN s.path IS NOT NULL THEN 'stac_only' ELSE 'index_only' END AS status,
       s.stac_epsg, i.index_epsg, coalesce(s.stac_epsg = i.index_epsg, false) AS crs_match
FROM s FULL OUTER JOIN i ON s.path = i.path AND s.year = i.year

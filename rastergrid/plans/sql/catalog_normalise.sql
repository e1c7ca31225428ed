-- One clean row per latest tile with path and EPSG code; tiles lacking either are left out.
WITH latest AS (
  SELECT * FROM stac_items s
  WHERE NOT EXISTS (SELECT 1 FROM stac_items t WHERE t.id = s.id AND t.updated > s.updated)
), one AS (SELECT DISTINCT ON (id) * FROM latest),
ver AS (SELECT id, CAST(count(DISTINCT updated) AS INTEGER) AS versions FROM stac_items GROUP BY id),
t AS (
  SELECT o.id AS tile_id, nullif(o.assets.data.href, '') AS path,
         coalesce(CAST(nullif(o.proj_epsg, 0) AS INTEGER), TRY_CAST(o.properties['proj:epsg'] AS INTEGER)) AS srid,
         CAST(year(o.datetime) AS INTEGER) AS year,
         o.bbox.xmin AS xmin, o.bbox.ymin AS ymin, o.bbox.xmax AS xmax, o.bbox.ymax AS ymax, o.geometry AS footprint,
         o.proj_transform[1] AS a, o.proj_transform[2] AS b, o.proj_transform[3] AS c,
         o.proj_transform[4] AS d, o.proj_transform[5] AS e, o.proj_transform[6] AS f,
         o.proj_shape[1] AS height, o.proj_shape[2] AS width, v.versions
  FROM one o JOIN ver v USING (id)
)
SELECT * FROM t WHERE path IS NOT NULL AND srid IS NOT NULL

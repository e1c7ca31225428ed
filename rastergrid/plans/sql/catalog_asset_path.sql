-- Object path, bucket and key of every row of both catalog forms.
WITH rows AS (
  SELECT 'stac' AS source, id AS tile, nullif(assets.data.href, '') AS path FROM stac_items
  UNION ALL
  SELECT 'index' AS source, NULL AS tile, nullif(path, '') AS path FROM tile_index
)
SELECT source, tile, path,
       CASE WHEN NOT starts_with(path, 's3://') THEN path
            WHEN strpos(substr(path, 6), '/') > 0 THEN substr(substr(path, 6), strpos(substr(path, 6), '/') + 1)
            ELSE '' END AS object_key,
       CASE WHEN starts_with(path, 's3://') THEN regexp_extract(path, '^s3://([^/]*)', 1) END AS bucket,
       CASE WHEN path IS NULL THEN 'no_path' END AS error
FROM rows

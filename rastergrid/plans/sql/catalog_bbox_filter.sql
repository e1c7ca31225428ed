-- Catalog rows whose bbox overlaps the default degree box around Great Britain.
SELECT id, updated, bbox.xmin AS xmin, bbox.ymin AS ymin, bbox.xmax AS xmax, bbox.ymax AS ymax
FROM stac_items
WHERE bbox.xmax >= -8.0 AND bbox.xmin <= 2.0 AND bbox.ymax >= 49.8 AND bbox.ymin <= 60.9

-- Catalog rows timestamped in 2019 or 2024 (UTC).
SELECT id, updated, datetime, CAST(year(datetime) AS INTEGER) AS year
FROM stac_items
WHERE year(datetime) IN (2019, 2024)

"""Sources and sinks: the project's Parquet tables, the tile catalog, GeoParquet and table writes."""

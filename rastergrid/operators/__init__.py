"""DataFrame -> DataFrame operators of the ingest and analysis jobs."""

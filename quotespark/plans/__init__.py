"""Whole jobs over a folder of quote tables: models, reports, ingest and refresh."""

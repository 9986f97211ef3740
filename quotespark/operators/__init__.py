"""DataFrame operators: staging, models, checks, ingest and upsert."""

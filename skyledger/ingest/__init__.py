"""Data ingestion: bulk backfill, message serialization and publishing."""

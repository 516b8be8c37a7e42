"""Readers and writers for source files, warehouse tables, Parquet footers and Kafka."""

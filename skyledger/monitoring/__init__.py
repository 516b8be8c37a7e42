"""Ingestion health monitoring and service level objectives (SLOs)."""

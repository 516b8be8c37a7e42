"""Warehouse table and model definitions, and warehouse-wide build and query jobs."""

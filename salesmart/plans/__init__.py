"""Warehouse jobs: clean layer, star schema, reports, quality checks, bronze load and pipelines."""

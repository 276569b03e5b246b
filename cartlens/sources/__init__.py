"""Typed readers of the raw tables, table writers, and seeded generators."""

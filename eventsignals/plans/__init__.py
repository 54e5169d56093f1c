"""Composed tables: inventory, manifest, raw load, staging, star schema, marts and reports."""

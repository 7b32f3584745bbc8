"""Constraint-checked Parquet tables, and the jobs that load, update and publish them."""

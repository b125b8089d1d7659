"""Readers and writers: input tables, the Parquet warehouse, databases and scratch space."""

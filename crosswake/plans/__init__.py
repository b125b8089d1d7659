"""Idempotent batch jobs that read inputs or stored tables and write output tables."""

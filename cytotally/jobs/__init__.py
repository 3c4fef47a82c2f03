"""Batch jobs that load and maintain a store and write the report."""

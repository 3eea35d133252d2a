"""Batch jobs that modify a lakehouse: schema sync, load and maintenance."""

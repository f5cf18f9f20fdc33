"""Batch jobs that read an archive, apply operators and write tables."""

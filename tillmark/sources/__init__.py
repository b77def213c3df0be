"""Readers and writers: input tables, landing files, CSV exports and batch-written tables."""

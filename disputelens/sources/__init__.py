"""Readers and writers: input tables, the fact store, summaries and CSV exports."""

"""Readers and writers: project tables, the record collection, raw record files, CSV exports."""

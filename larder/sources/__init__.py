"""Readers and writers: source tables, dropped files, API responses, documents, sinks."""

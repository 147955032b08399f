"""Readers and writers: input tables, storage helpers, CSV staging, workbooks, HTTP fetch."""

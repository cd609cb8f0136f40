"""Readers and writers: input tables, the star store, workbooks."""

"""Column-level helpers: header names, date parsing, month buckets, money."""

"""Incrementally merge new loads into stored tables without a full rebuild.

Each job rewrites only the partitions that the load can affect, commits atomically, and is
idempotent when rerun with the same load.
"""

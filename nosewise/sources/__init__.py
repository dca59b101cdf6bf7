"""Readers and writers of stored tables: catalog, snapshots, rate cache, upserts."""

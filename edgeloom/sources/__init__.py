"""Readers and writers: tables, staged feed lines, the manifest, the store."""

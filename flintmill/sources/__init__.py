"""Readers and writers for files, object stores, databases and keyed tables."""

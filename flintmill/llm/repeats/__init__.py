"""Exact byte-level substring deduplication using blockwise suffix sorting."""

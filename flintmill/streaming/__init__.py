"""Structured Streaming sources, sinks and per-batch computations that are safe to restart."""

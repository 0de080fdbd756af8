"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification."""

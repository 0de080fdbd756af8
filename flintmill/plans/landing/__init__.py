"""Raw landing zone files: game sales, track plays and people records."""

"""Travel history pipelines that convert API responses into messages, files and timelines."""

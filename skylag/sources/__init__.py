"""Data sources: stored tables, export files, topics and sharded streams."""

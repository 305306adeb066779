"""Near-duplicate document detection and passage-level deduplication."""

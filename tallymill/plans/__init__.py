"""File copy and compaction plans computed from file listings."""

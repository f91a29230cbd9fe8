"""Table maintenance and monitoring: health, file inventory, compaction,
unreferenced-file search and statistics."""

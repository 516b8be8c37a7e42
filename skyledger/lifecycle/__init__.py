"""Table maintenance: merges, retention, compaction, backups and size reports."""

"""Table schemas, readers, and the month-partitioned table store."""

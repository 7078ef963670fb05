"""Jobs that write: loading snapshots into history and storing the derived tables."""

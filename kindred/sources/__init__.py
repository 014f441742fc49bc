"""Table readers, CSV readers and small stored-table helpers."""

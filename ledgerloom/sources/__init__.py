"""Table scans, the snapshot store, staging and publishing sinks."""

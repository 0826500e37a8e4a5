"""Source system ingestion and file-based table storage."""

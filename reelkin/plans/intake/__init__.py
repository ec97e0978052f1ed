"""Raw file ingestion and pre-run validation."""

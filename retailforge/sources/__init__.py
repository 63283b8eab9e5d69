"""Table definitions, zone storage and CSV ingestion."""

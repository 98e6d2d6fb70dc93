"""Bronze ingestion of landing files: parsing, validation, quarantine and schema inference."""

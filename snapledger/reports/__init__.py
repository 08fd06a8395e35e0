"""Read-only reports on the register, its landing bucket and its ingestion jobs."""

"""Jobs that ingest landed rows and uploaded files into the warehouse."""

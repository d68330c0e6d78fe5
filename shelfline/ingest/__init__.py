"""Jobs that ingest delivered files and downloaded exports into typed tables."""

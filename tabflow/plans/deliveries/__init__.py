"""CSV ingestion: audit delivered files, infer their schemas, and load them into typed tables."""

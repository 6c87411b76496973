"""Data sources: CSV files, raw CSV text, a paginated REST API and the archive of past deliveries."""

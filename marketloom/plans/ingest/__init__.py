"""Data ingestion: prepare landed source files and load them into the raw tables."""

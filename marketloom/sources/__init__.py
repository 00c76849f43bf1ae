"""Data sources and sinks: input tables, landed text files, the warehouse and scratch storage."""

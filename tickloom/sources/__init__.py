"""Data sources and sinks: input datasets, landing folders and stored tables."""

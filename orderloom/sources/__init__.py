"""Data sources and sinks: landing zone files, the raw layer and stored tables."""

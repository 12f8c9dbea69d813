"""Data quality: declarative checks, the quality gate, and diagnostic reports for failures."""

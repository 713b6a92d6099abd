"""Data sources and sinks: table definitions, raw feeds, synthetic data generators and report files."""

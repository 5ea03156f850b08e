"""Data sources and sinks: feeds, input tables, persisted tables and extracts."""

"""Data sources and sinks: files, versioned tables, topics and database connectors."""

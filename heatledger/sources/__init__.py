"""Data sources and sinks: topics, tables, archives and SQL catalog names."""

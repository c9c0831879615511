"""Data sources: databases, files, message topics, schema registries and access lists."""

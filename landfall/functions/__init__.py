"""Row-level expressions, shared by batch and streaming jobs."""

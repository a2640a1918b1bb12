"""Structured Streaming jobs. Each returns its started query and resumes from its checkpoint."""

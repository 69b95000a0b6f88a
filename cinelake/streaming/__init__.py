"""Structured Streaming jobs. Each run resumes from its checkpoint, processes the available files and stops."""

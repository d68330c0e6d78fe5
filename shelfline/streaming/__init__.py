"""Structured Streaming jobs on the product feed. Each resumes from its checkpoint."""

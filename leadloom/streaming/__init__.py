"""Structured Streaming jobs that update profiles, scores, counts and the national model."""

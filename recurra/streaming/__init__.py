"""Structured Streaming jobs over the feedback landing feed."""

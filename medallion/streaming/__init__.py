"""Structured Streaming versions of the history jobs."""

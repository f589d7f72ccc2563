"""Continuous versions of the landing, silver, gold and monitoring jobs (Structured Streaming)."""

"""Streaming versions of the marts and review jobs (Structured Streaming)."""

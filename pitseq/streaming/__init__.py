"""Structured Streaming forms of the action log, histories, examples and readiness counts."""

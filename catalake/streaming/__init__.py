"""Structured Streaming versions of the per-file curated outputs."""

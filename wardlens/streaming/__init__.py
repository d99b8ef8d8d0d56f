"""Structured Streaming jobs over the admission event topic and estimate requests."""

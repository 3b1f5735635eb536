"""Sessionizing a stream of events with Structured Streaming."""

"""Structured Streaming forms of the stateful operators and the stream jobs."""

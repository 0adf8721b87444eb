"""Structured Streaming jobs, sinks and state management."""

"""Structured Streaming jobs: the advice stream, its sinks and its monitoring counts."""

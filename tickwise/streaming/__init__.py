"""Structured Streaming jobs: sources, stateful operators and repeatable sinks."""

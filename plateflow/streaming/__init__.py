"""Structured Streaming forms of the analytics, with checkpoints and exactly-once sinks."""

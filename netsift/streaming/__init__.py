"""Structured Streaming jobs: the same scoring, fed by a stream of log lines."""

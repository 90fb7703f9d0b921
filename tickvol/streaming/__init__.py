"""Structured Streaming jobs: file intake and incrementally maintained results."""

"""Structured Streaming jobs: topic archives, word counts, watched folders."""

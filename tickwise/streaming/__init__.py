"""Structured Streaming jobs: landing the feeds and keeping live daily tables."""

"""Structured Streaming jobs: landing quality, consolidation and dashboard answers."""

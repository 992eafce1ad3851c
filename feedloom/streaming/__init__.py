"""Structured Streaming jobs: continuous social collection and per-minute model usage."""

"""Structured Streaming jobs: the rating snapshot feed and the landing area."""

"""Structured Streaming jobs: files landing, notifications and runs arriving over time."""

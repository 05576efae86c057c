"""Structured Streaming jobs over activity rows and monthly files landing in a folder."""

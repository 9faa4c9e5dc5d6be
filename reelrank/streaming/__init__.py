"""Structured Streaming jobs over the app's rating event feed."""

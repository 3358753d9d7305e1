"""Structured Streaming jobs over arriving credit lines."""

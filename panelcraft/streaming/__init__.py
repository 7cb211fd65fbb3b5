"""Structured Streaming jobs that land service responses continuously."""

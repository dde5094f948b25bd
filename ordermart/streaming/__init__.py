"""Structured Streaming jobs over orders files arriving in a folder."""

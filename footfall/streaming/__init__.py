"""Structured Streaming outputs, and the application that runs them together."""

"""Data sources: message topics, the event lake and exported tables."""

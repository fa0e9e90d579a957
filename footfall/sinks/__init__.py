"""Data sinks: keyed serving tables, append-only logs, the event lake and the quarantine."""

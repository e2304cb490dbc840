"""Structured Streaming jobs that update warehouse tables as ratings and page requests arrive."""

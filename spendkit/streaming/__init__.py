"""Structured Streaming jobs: continuous loading of landed files and tables kept current per batch."""

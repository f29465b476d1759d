"""Structured Streaming jobs: ingest of landed files and live reports."""

"""Structured Streaming jobs: windowed features, labelled windows, feed ingestion and live scoring."""

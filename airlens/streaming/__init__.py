"""Streaming jobs: incremental scoring of newly arriving rows with saved models."""

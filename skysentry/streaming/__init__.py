"""Structured Streaming jobs: preprocessing, monitors and detection."""

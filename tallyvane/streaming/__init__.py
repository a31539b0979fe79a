"""Structured Streaming jobs: the observation producer, its consumers and live totals."""

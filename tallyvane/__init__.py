"""Batch and streaming jobs for weather observations, rental reporting and person records."""

__version__ = "0.1.0"

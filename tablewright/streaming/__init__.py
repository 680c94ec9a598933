"""Structured Streaming versions of the cleaning, scanning, scoring and monitoring jobs."""

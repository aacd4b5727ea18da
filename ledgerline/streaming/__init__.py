"""Structured Streaming versions of the cleaning, reports and change-feed jobs."""

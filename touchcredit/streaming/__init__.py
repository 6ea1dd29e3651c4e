"""Structured Streaming jobs that keep sessions, counts and ROI current as events arrive."""

"""Structured Streaming jobs with results independent of arrival order, batching and restarts."""

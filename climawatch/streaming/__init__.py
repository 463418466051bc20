"""Structured Streaming jobs, sinks and triggers for the readings and alerts topics."""

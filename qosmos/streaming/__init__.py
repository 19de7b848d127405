"""Structured Streaming jobs over telemetry export files as they land."""

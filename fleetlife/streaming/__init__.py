"""Structured Streaming jobs: the telemetry monitor, ingest streams, alert service."""

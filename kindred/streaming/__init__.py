"""Structured Streaming jobs with checkpointed, restartable, idempotent sinks."""

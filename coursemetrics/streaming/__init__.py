"""Structured Streaming jobs with checkpointed state and restartable outputs."""

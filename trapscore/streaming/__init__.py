"""Structured Streaming jobs: checkpointed state, update and append sinks."""

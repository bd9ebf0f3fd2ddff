"""Streaming jobs: checkpointed Structured Streaming forms of the operators."""

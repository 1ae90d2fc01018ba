"""Structured Streaming jobs. Each stores its checkpoint and output under a single root directory."""

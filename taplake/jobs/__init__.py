"""Batch jobs that read from and write to the lake. Each is safe to rerun after an interruption."""

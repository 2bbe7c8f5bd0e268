"""Structured Streaming forms of the jobs, with checkpoints and retry-safe outputs."""

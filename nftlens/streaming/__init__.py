"""Structured Streaming versions of the jobs: incremental, restartable."""

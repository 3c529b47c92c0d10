"""Structured Streaming versions of the jobs, for sources that deliver data continuously."""

"""Structured Streaming forms of the jobs: live feeds, archives and stateful detectors."""

"""Structured Streaming versions of the live-timing views."""

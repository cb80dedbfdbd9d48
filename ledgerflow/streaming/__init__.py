"""Structured Streaming versions of the feed processing."""

"""Structured Streaming jobs that keep feature tables current as data arrives."""

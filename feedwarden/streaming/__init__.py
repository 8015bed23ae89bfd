"""Structured Streaming jobs that keep tables current as bronze pages arrive, in any order."""

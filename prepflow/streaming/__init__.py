"""Structured Streaming versions of the alert job and of fraud scoring."""

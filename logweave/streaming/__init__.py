"""Structured Streaming versions of the reports and table loads."""

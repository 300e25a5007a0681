"""Readers of log lines and stored counts, and the text report writer."""

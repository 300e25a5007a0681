"""Intermediate tables in the shared folder: evaluated once, safe against lost executors."""

from logweave.workspace import stored

__all__ = ["stored"]

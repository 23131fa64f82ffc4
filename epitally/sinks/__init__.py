"""Append-only writers. Existing files are never overwritten or deleted."""

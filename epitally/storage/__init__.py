"""Where data lives: file systems, object stores, scratch space and published tables."""

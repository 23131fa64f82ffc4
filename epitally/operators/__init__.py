"""General-purpose, storage-agnostic DataFrame operators."""

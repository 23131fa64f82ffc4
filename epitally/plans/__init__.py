"""Batch jobs and reports composed of sources, operators and sinks."""

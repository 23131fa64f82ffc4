"""Spark jobs that ingest, clean, aggregate and analyse disease-surveillance reports."""

__version__ = "0.1.0"

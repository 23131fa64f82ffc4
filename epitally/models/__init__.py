"""Statistical models of the case series."""

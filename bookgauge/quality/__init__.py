"""Declarative data quality checks, quality reporting, and quarantine of failing rows."""

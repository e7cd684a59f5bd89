"""Spark jobs that model, validate and analyze a portfolio of customers, accounts and loans."""

__version__ = "0.1.0"

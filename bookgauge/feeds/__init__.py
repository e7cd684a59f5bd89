"""Batch jobs that incrementally update the portfolio from the account update and posting feeds."""

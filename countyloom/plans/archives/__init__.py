"""Batch jobs for publishers' download pages and the monthly export archives they link to."""

"""Batch jobs and reports, grouped by application."""

"""Batch jobs and reports on log ordering, completeness, load and replay."""

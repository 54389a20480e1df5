"""Batch jobs and reports on the text cleaner's messages."""

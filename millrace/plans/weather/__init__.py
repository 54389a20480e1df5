"""Batch jobs and reports on sensor readings and station state."""

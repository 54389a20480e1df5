"""Batch jobs and reports on clicks and published counts."""

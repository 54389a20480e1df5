"""Keyed event log processing on Spark: a text cleaner, a weather analyzer and a click counter.

Batch and streaming jobs share the same DataFrame operators. See the README for an overview.
"""

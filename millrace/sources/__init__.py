"""Data sources and sinks: input tables, logs, Kafka topics and versioned tables."""

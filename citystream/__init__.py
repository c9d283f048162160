"""City telemetry analytics on Spark.

Validates landed sensor messages, routes failures to a dead-letter table,
enriches bus positions from a changing route table, computes windowed
energy and air-quality summaries, detects pollution emergencies, gridlock
and bus bunching, and reports on data quality and consumer lag.

Every operator is a function from DataFrames to DataFrames, so the same
code runs over historical tables and, where it makes sense, live streams.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

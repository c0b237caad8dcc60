"""opsdeck: Spark jobs for the data around operational databases.

Shop reporting, application events and logs, database workload telemetry,
metric alerting, fleet geospatial analytics, catalogue vector search, change
capture and row policies, all written as DataFrame and Structured Streaming
jobs on Spark's public API.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

"""Power-grid telemetry rollups on Apache Spark.

Loads meter readings in batches or from a message topic, stores them in
month-partitioned Parquet tables, and keeps per-region minute and hour rollups
of power and price current: full builds, incremental refreshes with a
configurable lookback for late events, stream-maintained summaries and facts,
and data-quality reports.  Everything is expressed with the DataFrame and
Structured Streaming APIs so Catalyst plans the work.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

"""riffle: card-transaction, clickstream and text stream processing on Spark.

The package turns raw topic archives, customer files and socket line logs into
typed tables, enriches and aggregates them, groups page views into sessions and
delivers results with at-most-once, at-least-once or exactly-once guarantees.
Every operator is a DataFrame-to-DataFrame function that works on stored tables;
the `riffle.streaming` module runs the same operators on streaming DataFrames.
"""

__all__ = ["session", "tables"]

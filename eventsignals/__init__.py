"""eventsignals: a Spark-native warehouse for media-coded news-event feeds.

The package turns a feed's published listing and its landed export files
into a typed star schema, weekly spike monitoring, per-country event and
actor profiles, ranked reports and data-quality checks.  Every operator is a
function from DataFrames to DataFrames; reading and writing stay at the
edges (``eventsignals.sources``) so the same plans run in batch or inside a
Structured Streaming ``foreachBatch``.
"""

__version__ = "0.1.0"

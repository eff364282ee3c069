"""cardflow: card-transaction analytics on Apache Spark.

Raw card transactions arrive as CSV files or as JSON messages on a topic. They
are typed and cleaned, routed by their fraud label into a non-fraud store and a
fraud store (Parquet), enriched with a transaction date, a padded time and a
VND amount, and summarised into six reports (per user, hour, merchant, city,
state and weekday) that are published as catalog tables, views and CSV files.

Every step is a ``DataFrame -> DataFrame`` transformation, so batch jobs and
Structured Streaming queries share the same code and the work stays on the
executors from source to sink.
"""

__version__ = "0.1.0"

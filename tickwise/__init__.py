"""tickwise: a Spark-native market-data pipeline.

It cleans quote and headline feeds, scores headlines with Spark expressions,
lands both feeds in Parquet with Structured Streaming, rolls prices and
sentiment up into a daily summary per asset, and derives correlation and
dashboard tables from that summary.

Every transformation is a ``DataFrame -> DataFrame`` function; reading and
writing live in :mod:`tickwise.sources` and :mod:`tickwise.sinks`, complete
jobs in :mod:`tickwise.plans`, and streaming jobs in :mod:`tickwise.streaming`.
"""

__version__ = "0.1.0"

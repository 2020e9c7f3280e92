"""Column expressions shared by batch and streaming jobs.

All of them are built from ``pyspark.sql.functions`` and run in the JVM; none
calls back into Python.
"""

from tickwise.functions.numeric import (
    clamp,
    implied_sentiment,
    keyed_noise,
    pearson,
    round_half_up,
)
from tickwise.functions.text import tokenize
from tickwise.functions.timefmt import (
    event_date,
    event_time,
    format_timestamp,
    format_timestamp_micros,
)

__all__ = [
    "clamp",
    "event_date",
    "event_time",
    "format_timestamp",
    "format_timestamp_micros",
    "implied_sentiment",
    "keyed_noise",
    "pearson",
    "round_half_up",
    "tokenize",
]

"""Intermediate tables in the shared folder, so that lost executors cost a reread, not a rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickwise.session import new_run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return the table read back."""
    folder = new_run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def dealt(df: DataFrame) -> DataFrame:
    """``df`` to be joined by shuffling, however small its files look.

    Spark judges a stored table by its compressed size, and would collect
    millions of narrow rows on the driver to send them to every executor.
    """
    return df.hint("merge")

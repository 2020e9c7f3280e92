"""Reading a published table back from the warehouse over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def quoted(spark: SparkSession, url: str, name: str) -> str:
    """A column name as the database at ``url`` quotes it."""
    return spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(name)


def read_warehouse_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    split_by: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """The warehouse table as a DataFrame.

    Filters are pushed to the database unless ``pushDownPredicate`` is
    ``"false"`` in ``properties`` (needed for Derby, which cannot compare its
    default text columns).

    One task reads the whole table unless ``split_by`` names a number, date or
    timestamp column: its range is then cut into ``partitions`` equal parts
    (default: one for each task slot), each read by a task of its own.
    """
    reader = spark.read.format("jdbc").options(url=url, **(properties or {}))
    if split_by is not None:
        column = quoted(spark, url, split_by)
        ends = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) ends"
        low, high = reader.option("dbtable", ends).load().first()
        if low is not None:
            parts = partitions or spark.sparkContext.defaultParallelism
            reader = reader.options(partitionColumn=split_by, lowerBound=str(low), upperBound=str(high), numPartitions=parts)
    return reader.option("dbtable", table).load()


def query_warehouse_table(
    spark: SparkSession,
    url: str,
    table: str,
    sql: str,
    properties: dict | None = None,
    view: str | None = None,
    split_by: str | None = None,
) -> DataFrame:
    """Run Spark SQL over a warehouse table registered as a temporary view.

    The view is named ``view`` (default: the table name), so ad-hoc queries
    written against the warehouse run unchanged on Spark.  ``split_by`` is the
    column whose range is shared out among the reading tasks.
    """
    read_warehouse_table(spark, url, table, properties, split_by).createOrReplaceTempView(view or table)
    return spark.sql(sql)

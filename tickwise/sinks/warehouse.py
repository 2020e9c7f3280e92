"""Publishing a table to the warehouse over JDBC."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickwise.sources.warehouse import quoted, read_warehouse_table

#: Times a staging table is filled before the job gives up.
FILL_ATTEMPTS = 3


def _execute(spark: SparkSession, url: str, properties: dict, statements: list[str]) -> None:
    """Run SQL statements in the database as one transaction."""
    jvm = spark.sparkContext._jvm
    java_properties = jvm.java.util.Properties()
    for key, value in properties.items():
        java_properties.setProperty(key, str(value))
    connection = jvm.java.sql.DriverManager.getConnection(url, java_properties)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        for sql in statements:
            statement.executeUpdate(sql)
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()


def overwrite_warehouse_table(
    df: DataFrame, url: str, table: str, properties: dict | None = None
) -> None:
    """Replace the rows of the warehouse table with ``df``, which is read twice.

    Executors fill a staging table in parallel; ``numPartitions`` in
    ``properties`` caps the number of concurrent connections.  A task that is
    retried after its commit inserts its rows again, so a staging table that
    does not hold exactly as many rows as ``df`` is filled anew.  Its rows then
    replace those of the table in one transaction: readers see the old rows or
    the new ones.  The table is created if absent; one that exists keeps its
    definition and must have the same columns.
    """
    spark, properties = df.sparkSession, dict(properties or {})
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(quoted(spark, url, name) for name in df.columns)
    expected = df.count()
    df.limit(0).write.jdbc(url=url, table=staging, properties=properties)
    try:
        for _ in range(FILL_ATTEMPTS):
            df.write.jdbc(url=url, table=staging, mode="overwrite", properties=properties)
            stored = read_warehouse_table(spark, url, staging, properties).count()
            if stored == expected:
                break
        else:
            raise RuntimeError(f"{staging} holds {stored} rows, expected {expected}")
        df.limit(0).write.jdbc(url=url, table=table, mode="append", properties=properties)
        replace = [f"DELETE FROM {table}", f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}"]
        _execute(spark, url, properties, replace)
    finally:
        _execute(spark, url, properties, [f"DROP TABLE {staging}"])

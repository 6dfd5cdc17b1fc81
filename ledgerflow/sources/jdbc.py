"""Detail tables read from the bank's relational database over JDBC.

The read is split across parallel readers by ranges of a numeric column
(``partition_column`` between ``lower`` and ``upper`` in ``partitions``
slices); stated column types replace the driver's mapping
(``customSchema``), so amounts and keys arrive with the warehouse's types.
Filters on the result are pushed into the database query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, column_types: str | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int = 8,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` over JDBC, optionally in ``partitions`` parallel slices."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if column_types:
        reader = reader.option("customSchema", column_types)
    if partition_column is not None:
        if lower is None or upper is None:
            raise ValueError("lower and upper bounds are needed to split the read")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               column_types: str | None = None, batch_size: int = 10_000,
               properties: dict[str, str] | None = None) -> None:
    """Bulk-write ``df`` to a database table in batches of ``batch_size`` rows."""
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()

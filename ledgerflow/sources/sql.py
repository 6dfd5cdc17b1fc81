"""SQL over named frames.

``query_views`` registers DataFrames as temporary views and runs a SQL
text (CTEs included) with named parameters; Catalyst plans it exactly like
the equivalent DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def query_views(spark: SparkSession, sql: str, views: dict[str, DataFrame],
                args: dict | None = None) -> DataFrame:
    """Run ``sql`` with each frame of ``views`` visible under its name."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or None)

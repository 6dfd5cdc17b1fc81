"""Loading the detail layer from the bank's CSV files.

Files are routed to tables by their names, read by position with the table's
encoding, and checked line by line.  Lines with a field that is not a value of
its declared type go to a side table with their file and the reason; the others
are cleaned and upserted like any extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.plans.loading import SUMMARY_SCHEMA, UNREAD, UNREAD_TYPE, load_all, load_extract
from ledgerflow.schemas import TableSpec
from ledgerflow.sources.csv import list_routed_files, read_csv_checked
from ledgerflow.sources.values import empty_frame

CSV_SUMMARY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("lines_read", T.LongType()),
    T.StructField("lines_unreadable", T.LongType()), *SUMMARY_SCHEMA.fields[2:]])


def load_csv_extracts(spark: SparkSession, folder: str, warehouse: str) -> DataFrame:
    """Load every ``<table>.csv`` under ``folder``, in subfolders too; one summary row per table.

    ``lines_read`` is the sum of the other counts.  A table may come in several
    files, and one without a file gets zeros.  Loading the same files again
    changes no detail table.
    """
    files: dict[str, list[str]] = {}
    for row in list_routed_files(spark, folder).collect():
        files.setdefault(row["table_name"], []).append(row["path"])

    def load(spec: TableSpec) -> tuple[tuple, tuple]:
        if spec.name not in files:
            summary, log = load_extract(spark, empty_frame(spark, spec.schema), spec, warehouse)
            return (spec.name, 0, 0, *(0 for _ in summary[2:])), log
        lines = read_csv_checked(spark, files[spec.name], spec.schema, encoding=spec.encoding)
        unread = F.when(F.col("unreadable") != "", F.struct(
            F.monotonically_increasing_id(), "file", "line", F.concat(F.lit("unreadable "), "unreadable")).cast(UNREAD_TYPE))
        summary, log = load_extract(spark, lines.select(*spec.columns, unread.alias(UNREAD)), spec, warehouse)
        read, *others = (n or 0 for n in summary[1:])
        return (spec.name, read, read - sum(others), *others), log

    return load_all(spark, warehouse, load, CSV_SUMMARY_SCHEMA)

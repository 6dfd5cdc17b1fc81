"""Form 101 export, manual corrections and the transfer log.

The monthly report is exported as UTF-8 CSV with a header and a leading
unnamed 0-based row index, read back and cast to the report's types, then
corrected cell by cell from a table of patches keyed by (month, ledger
account, side, column), and stored as a typed copy.  The stored report
itself is left as it is.  Every read and write of the job is logged with
its start and end time and the session that ran it.

The report has one row per (chapter, ledger account, side), so its size is
bounded by the chart of accounts: numbering it with a global window and
writing the export as one file are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.money import REPORT
from ledgerflow.operators.joins import broadcast_if_small
from ledgerflow.plans.form101 import (
    KEY_COLUMNS, REPORT_COLUMNS, REPORT_DATE, REPORT_SCHEMA, REPORT_TABLE, form101_sql, run_form101)
from ledgerflow.session import source_warehouse
from ledgerflow.sinks.files import plain_text
from ledgerflow.sinks.logs import append_numbered, now, session_user
from ledgerflow.sources.csv import cast_to_schema, text_schema
from ledgerflow.sources.tables import SourceTables
from ledgerflow.sources.values import literal_rows

INDEX_COLUMN = "row_idx"
PATCHABLE = list(REPORT_COLUMNS[5:])

TRANSFER_LOG_SCHEMA = T.StructType([
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("operation", T.StringType()),
    T.StructField("object", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("application_id", T.StringType()),
    T.StructField("application_name", T.StringType()),
])


class TransferLog:
    """Collects "Reading" / "Writing" entries and appends them in one write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.rows: list[tuple] = []

    def record(self, operation: str, obj: str, start, end) -> None:
        sc = self.spark.sparkContext
        self.rows.append((start, end, operation, obj, session_user(self.spark),
                          sc.applicationId, sc.appName))

    def flush(self) -> DataFrame:
        """Append the collected entries (record numbers assigned on write)."""
        df = literal_rows(self.spark, self.rows, TRANSFER_LOG_SCHEMA)
        append_numbered(df, self.path)
        self.rows = []
        return df


def export_report_csv(report: DataFrame, folder: str) -> None:
    """One UTF-8 CSV file: header, leading unnamed 0-based index in key order,
    values as plain text (decimals without exponent)."""
    w = Window.orderBy(*KEY_COLUMNS)
    numbered = report.select((F.row_number().over(w) - 1).alias(INDEX_COLUMN), *REPORT_COLUMNS)
    text = plain_text(numbered).withColumnRenamed(INDEX_COLUMN, "")
    (text.orderBy(F.col("``").cast("long")).coalesce(1).write.mode("overwrite")
     .option("header", True).option("sep", ",").option("encoding", "UTF-8")
     .option("nullValue", "").option("emptyValue", "").option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(folder))


def read_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The export read back: index skipped, columns cast to the report types."""
    schema = T.StructType([T.StructField(INDEX_COLUMN, T.StringType())] + list(text_schema(REPORT_SCHEMA)))
    raw = (spark.read.schema(schema).option("header", True).option("enforceSchema", True)
           .option("sep", ",").option("encoding", "UTF-8").csv(folder))
    return cast_to_schema(raw.drop(INDEX_COLUMN), REPORT_SCHEMA)


def patch_cells(report: DataFrame, patches: DataFrame, from_date) -> DataFrame:
    """Apply cell corrections by key.

    Patches of the report's month hit every row with the same ledger account
    and side; the highest patch id wins a cell; a NULL value blanks it.
    Patches of unknown columns or missing rows change nothing.
    """
    p = patches.where((F.col("from_date") == F.lit(from_date))
                      & F.col("column_name").isin(PATCHABLE))
    winners = p.groupBy("ledger_account", "characteristic", "column_name").agg(
        F.max(F.struct("patch_id", F.col("new_value").alias("v"))).alias("w"))
    wide = winners.groupBy("ledger_account", "characteristic").pivot(
        "column_name", PATCHABLE).agg(F.first(F.struct(F.lit(True).alias("hit"),
                                                       F.col("w.v").alias("v"))))
    wide = wide.select("ledger_account", "characteristic",
                       *[F.col(c).alias(f"_p_{c}") for c in PATCHABLE])
    joined = report.join(broadcast_if_small(wide, size_of=patches),
                         ["ledger_account", "characteristic"], "left")
    cols = []
    for c in REPORT_COLUMNS:
        if c in PATCHABLE:
            patch = F.col(f"_p_{c}")
            cols.append(F.when(patch["hit"].isNotNull(), patch["v"].cast(REPORT))
                        .otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def form101_roundtrip(spark: SparkSession, source_dir: str, report_date=REPORT_DATE,
                      warehouse: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Run the export round trip; returns (corrected copy, transfer log rows)."""
    wh = warehouse or source_warehouse(spark, source_dir)
    report = run_form101(spark, source_dir, report_date, warehouse=wh)
    log = TransferLog(spark, f"{wh}/transfer_log")
    folder = f"{wh}/exports/{REPORT_TABLE}_{report_date}.csv"
    start = now()
    export_report_csv(report, folder)
    end = now()
    log.record("Reading", f"{wh}/{REPORT_TABLE}", start, end)
    log.record("Writing", folder, start, end)
    back = read_report_csv(spark, folder)
    first = report.select("from_date").first()
    from_date = first[0] if first else None
    corrected = patch_cells(back, SourceTables(spark, source_dir).report_patches, from_date)
    target = f"{wh}/{REPORT_TABLE}_v2"
    start = now()
    corrected.select(*REPORT_COLUMNS).write.mode("overwrite").parquet(target)
    end = now()
    log.record("Reading", folder, start, end)
    log.record("Writing", target, start, end)
    entries = log.flush()
    return spark.read.schema(REPORT_SCHEMA).parquet(target), entries


def run_form101_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    return form101_roundtrip(spark, source_dir)[0]


def run_audit_transfer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transfer log entries of one export round trip."""
    return form101_roundtrip(spark, source_dir)[1]


def _roundtrip_sql() -> str:
    base = form101_sql(REPORT_DATE)
    cols = []
    for c in REPORT_COLUMNS:
        if c in PATCHABLE:
            cols.append(
                f"CASE WHEN EXISTS (SELECT 1 FROM wp WHERE wp.ledger_account = f.ledger_account "
                f"AND wp.characteristic = f.characteristic AND wp.column_name = '{c}') "
                f"THEN (SELECT CAST(wp.new_value AS DECIMAL(23,8)) FROM wp "
                f"WHERE wp.ledger_account = f.ledger_account AND wp.characteristic = f.characteristic "
                f"AND wp.column_name = '{c}') ELSE f.{c} END AS {c}")
        else:
            cols.append(f"f.{c}")
    return f"""
WITH f AS ({base}),
wp AS (SELECT p.ledger_account, p.characteristic, p.column_name, p.new_value
       FROM report_patches p
       WHERE p.from_date = DATE '2018-01-01' AND p.patch_id = (
         SELECT max(q.patch_id) FROM report_patches q WHERE q.from_date = p.from_date
           AND q.ledger_account = p.ledger_account AND q.characteristic = p.characteristic
           AND q.column_name = p.column_name))
SELECT {", ".join(cols)} FROM f
"""


# Reference SQL (DuckDB) of the corrected January report.
FORM101_ROUNDTRIP_SQL = _roundtrip_sql()

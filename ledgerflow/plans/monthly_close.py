"""The monthly close: load the extracts, fill daily turnover, build the report.

Every layer is a set of named tables with declared types, so the close can be
followed with SQL while it runs and afterwards.  Only stored rows go from one
step to the next: what the load quarantines takes part in nothing.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.dates import to_pydate
from ledgerflow.plans.form101 import (
    KEY_COLUMNS, REPORT_DATE, REPORT_SCHEMA, REPORT_TABLE, VALUE_COLUMNS, form101_from_rows, form101_rows, form101_sql, store_report)
from ledgerflow.plans.loading import SUMMARY_SCHEMA, accepted_sql, load_all, load_extract, read_extract
from ledgerflow.plans.turnover import TURNOVER_SCHEMA, TURNOVER_TABLE, account_turnover, store_account_turnover
from ledgerflow.schemas import EXTRACTS, TableSpec
from ledgerflow.session import source_warehouse
from ledgerflow.sinks.catalog import create_database, create_like, insert_columns, register_table
from ledgerflow.sinks.logs import now
from ledgerflow.sources.values import literal_rows

STEP_LOG_SCHEMA = T.StructType([
    T.StructField("logged_at", T.TimestampNTZType()), T.StructField("step", T.StringType()), T.StructField("on_date", T.DateType()),
    T.StructField("n_rows", T.LongType()), T.StructField("message", T.StringType())])


class Close:
    """The named tables of one close: detail layer, marts and step log."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark, self.warehouse = spark, f"{warehouse}/close"
        self.database = f"close_{hashlib.sha1(warehouse.encode()).hexdigest()[:10]}"
        create_database(spark, self.database)
        self._register("step_log", STEP_LOG_SCHEMA)

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def _register(self, table: str, schema: T.StructType, folder: str | None = None, *partitions: str) -> None:
        register_table(self.spark, self.name(table), f"{self.warehouse}/{folder or table}", schema, partitions)
        self.spark.catalog.refreshTable(self.name(table))

    def log(self, step: str, event: str, on_date: dt.date, n_rows: int | None = None) -> None:
        """Note the start or end of a step in the step log."""
        row = literal_rows(self.spark, [(now(), step, on_date, n_rows, event)], STEP_LOG_SCHEMA)
        text = F.concat("step", F.lit(" for "), F.date_format("on_date", "yyyy-MM-dd"), F.lit(": "), "message",
                        F.coalesce(F.concat(F.lit(", "), F.col("n_rows").cast("string"), F.lit(" rows")), F.lit("")))
        columns = [c for c in STEP_LOG_SCHEMA.fieldNames() if c != "n_rows" or n_rows is not None]
        insert_columns(self.spark, self.name("step_log"), row.withColumn("message", text), columns)

    def load(self, source_dir: str, on_date: dt.date) -> None:
        """Load the extracts into the detail tables."""
        self.log("load", "start", on_date)

        def load(spec: TableSpec) -> tuple:
            return load_extract(self.spark, read_extract(self.spark, source_dir, spec), spec, self.warehouse)

        summary = load_all(self.spark, self.warehouse, load, SUMMARY_SCHEMA).collect()
        for spec in EXTRACTS:
            self._register(spec.name, spec.schema, f"detail/{spec.name}", next(
                k for k in spec.keys if isinstance(spec.schema[k].dataType, T.DateType)))
        self.log("load", "end", on_date, sum(r["rows_loaded"] for r in summary))

    def fill_turnover(self, on_date: dt.date) -> None:
        """Replace the turnover of the month's days up to ``on_date``."""
        self.log("turnover", "start", on_date)
        first = on_date.replace(day=1)
        turnover = account_turnover(*(self.spark.table(self.name(t)) for t in ("ft_posting_f", "md_account_d", "md_exchange_rate_d")), first, on_date)
        rows = store_account_turnover(self.spark, turnover, self.warehouse, first, on_date, source="monthly_close").count()
        self._register(TURNOVER_TABLE, TURNOVER_SCHEMA, None, "on_date")
        self.log("turnover", "end", on_date, rows)

    def report(self, on_date: dt.date) -> DataFrame:
        """Replace the month's report, and its copy in a second table of the same structure."""
        self.log("report", "start", on_date)
        table = lambda name: self.spark.table(self.name(name))
        first = on_date.replace(day=1)
        turnover = table(TURNOVER_TABLE).where(F.col("on_date").between(first, on_date))
        rows = form101_rows(*(table(t) for t in ("md_ledger_account_s", "md_account_d", "md_currency_d", "ft_balance_f", "md_exchange_rate_d")),
                            turnover, [on_date])
        report = store_report(self.spark, form101_from_rows(rows), self.warehouse, (on_date,), source="monthly_close")
        self._register(REPORT_TABLE, REPORT_SCHEMA, None, "from_date")
        copy, columns = f"{REPORT_TABLE}_copy", ", ".join(c for c in REPORT_SCHEMA.fieldNames() if c != "from_date")
        create_like(self.spark, self.name(REPORT_TABLE), self.name(copy), f"{self.warehouse}/{copy}")
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(copy)} PARTITION (from_date = DATE'{first}') "
                       f"SELECT {columns} FROM {self.name(REPORT_TABLE)} WHERE from_date = DATE'{first}'")
        self.log("report", "end", on_date, report.count())
        return report


def run_monthly_close(spark: SparkSession, source_dir: str, report_date=REPORT_DATE, warehouse: str | None = None) -> DataFrame:
    """Close a month over the extracts of a folder and return the stored report.

    Running it again on the same extracts changes no stored row.
    """
    on_date = to_pydate(report_date)
    close = Close(spark, warehouse or source_warehouse(spark, source_dir))
    close.load(source_dir, on_date)
    close.fill_turnover(on_date)
    return close.report(on_date).select("from_date", "to_date", *KEY_COLUMNS, *VALUE_COLUMNS)


# Reference SQL (DuckDB): the report over the rows that the load keeps.
MONTHLY_CLOSE_SQL = f"""
WITH {", ".join(map(accepted_sql, EXTRACTS))}
SELECT from_date, to_date, {", ".join((*KEY_COLUMNS, *VALUE_COLUMNS))} FROM ({form101_sql(REPORT_DATE)})"""

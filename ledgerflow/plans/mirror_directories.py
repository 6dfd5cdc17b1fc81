"""The account mirror over numbered delta directories, from creation to restart.

Each run lists the directories, reads only files it has not stored yet, and
applies what the log does not hold, in numeric order.  The log is a CSV file
set that only ever grows: one line per applied delta, with what it changed.
A run that stops before logging is simply repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.merge import MIRROR_COLUMNS, MIRROR_KEY, classify_delta_rows
from ledgerflow.plans.mirror import MirrorStore
from ledgerflow.sinks.files import write_csv
from ledgerflow.sinks.logs import now, path_exists
from ledgerflow.sources.csv import read_csv_positional
from ledgerflow.sources.deltas import list_delta_files, read_delta_files
from ledgerflow.sources.values import empty_frame, literal_rows

_COUNTS = ("rows_read", "rows_applied", "inserted_keys", "changed_keys", "mirror_rows")
APPLIED_LOG_SCHEMA = T.StructType([
    T.StructField("delta_id", T.LongType()), T.StructField("run", T.IntegerType()), *(T.StructField(c, T.LongType()) for c in _COUNTS),
    T.StructField("time_start", T.TimestampType()), T.StructField("time_end", T.TimestampType())])


class DirectoryMirror(MirrorStore):
    """A mirror fed from delta directories, with its log in CSV."""

    def log(self) -> DataFrame:
        """One row per applied delta; a line that was written twice counts once."""
        if not path_exists(self.spark, self.log_path):
            return empty_frame(self.spark, APPLIED_LOG_SCHEMA)
        return read_csv_positional(self.spark, self.log_path, APPLIED_LOG_SCHEMA).dropDuplicates(["delta_id"])

    def logged(self) -> set[int]:
        return {r[0] for r in self.log().select("delta_id").collect()}

    def update(self, directories: str) -> list[int]:
        """Apply the directories that are new, and new files of old ones; returns the ids of the new ones."""
        started = now()
        files = list_delta_files(self.spark, directories)
        known = self.rows().select("delta_id", "file_name").distinct()
        new_files = [r[0] for r in files.join(known, ["delta_id", "file_name"], "left_anti").select("path").collect()]
        if new_files:
            self.add_rows(read_delta_files(self.spark, new_files, MIRROR_COLUMNS))
        pending = sorted({r[0] for r in files.select("delta_id").distinct().collect()} - self.logged())
        if pending:
            self._log_changes(pending, started)
        return pending

    def _log_changes(self, pending: list[int], started: dt.datetime) -> None:
        last = self.checkpoint()
        before = self.after(last).withColumn("delta_id", F.lit(-1 if last is None else last).cast("long"))
        rows = self.rows().where(F.col("delta_id").isin(pending))
        judged = classify_delta_rows(rows)
        (judged.where("reason is not null").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("delta_id").parquet(f"{self.root}/quarantine"))

        # a key has one row per delta at most, so its states follow from one short window
        by_key = Window.partitionBy(MIRROR_KEY).orderBy("delta_id")
        state = F.struct(*(F.last(c, ignorenulls=True).over(by_key).alias(c) for c in MIRROR_COLUMNS))
        states = (judged.where("reason is null").drop("reason").unionByName(before).select(MIRROR_KEY, "delta_id", state.alias("state"))
                  .withColumn("previous", F.lag("state").over(by_key)).where(F.col("delta_id").isin(pending)))
        new = F.col("previous").isNull()
        changes = {r["delta_id"]: r for r in states.groupBy("delta_id").agg(
            F.count("*").alias("applied"), F.count_if(new).alias("inserted"),
            F.count_if(~new & (F.col("state") != F.col("previous"))).alias("changed")).collect()}
        read = dict(map(tuple, rows.groupBy("delta_id").count().collect()))
        size, run = before.count(), (self.log().agg(F.max("run")).first()[0] or 0) + 1
        lines = []
        for delta_id in pending:
            applied, inserted, changed = changes[delta_id][1:] if delta_id in changes else (0, 0, 0)
            size += inserted
            lines.append((delta_id, run, read.get(delta_id, 0), applied, inserted, changed, size, started, now()))
        write_csv(literal_rows(self.spark, lines, APPLIED_LOG_SCHEMA), self.log_path, mode="append")

"""Audit logs: message chunks, message volumes and late log entries.

Messages longer than a row of the message table are stored as pieces of
at most 4,000 characters (Unicode code points); a message's pieces, joined
in order, give the message back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.numbering import prefix_aggregate
from ledgerflow.session import source_warehouse
from ledgerflow.sinks.logs import append_numbered
from ledgerflow.sources.tables import SourceTables

CHUNK_CHARS = 4000
MESSAGE_COLUMNS = ["message_id", "logged_at", "source", "message_type"]


def message_chunks(messages: DataFrame, size: int = CHUNK_CHARS) -> DataFrame:
    """One row per piece of at most ``size`` characters; empty and NULL
    messages give no rows; the message level is kept as given."""
    text = F.col("message")
    filled = messages.where(F.length(text) > 0)
    starts = F.sequence(F.lit(1), F.length(text), F.lit(size))
    pieces = filled.select(*MESSAGE_COLUMNS, "message", F.posexplode(starts).alias("pos", "start"))
    return pieces.select(
        "message_id", (F.col("pos") + 1).cast("int").alias("chunk_no"), "logged_at", "source",
        "message_type", F.substring(text, F.col("start"), F.lit(size)).alias("message"))


def run_audit_message_chunks(spark: SparkSession, source_dir: str,
                             warehouse: str | None = None) -> DataFrame:
    """Chunk the messages and append them to the message table, where record
    numbers are assigned on write."""
    chunks = message_chunks(SourceTables(spark, source_dir).log_messages)
    wh = warehouse or source_warehouse(spark, source_dir)
    append_numbered(chunks, f"{wh}/lg_message_chunks")
    return chunks


def message_summary(messages: DataFrame, size: int = CHUNK_CHARS) -> DataFrame:
    """Per (source, level): messages, empty ones, characters, pieces and the
    latest time."""
    n = F.coalesce(F.length("message"), F.lit(0))
    return messages.groupBy("source", "message_type").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(n == 0).alias("empty_messages"),
        F.sum(n).cast("long").alias("total_chars"),
        F.sum(F.ceil(n / F.lit(size))).cast("long").alias("chunks"),
        F.max("logged_at").alias("last_logged_at"))


def run_message_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return message_summary(SourceTables(spark, source_dir).log_messages)


def late_messages(messages: DataFrame) -> DataFrame:
    """Messages logged earlier than some message with a smaller id.

    ``previous_max`` is the running maximum of ``logged_at`` over smaller
    ids, computed with a distributed prefix maximum (range partitions by
    id, per-partition maxima as offsets), not a single-task window.
    """
    base = messages.select("message_id", "logged_at")
    with_prev = prefix_aggregate(base, [], ["message_id"], "logged_at", "previous_max", "max")
    late = with_prev.where(F.col("logged_at") < F.col("previous_max"))
    return late.select("message_id", "logged_at", "previous_max",
                       F.expr("timestampdiff(SECOND, logged_at, previous_max)").cast("long")
                       .alias("lag_seconds"))


def run_late_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_messages(SourceTables(spark, source_dir).log_messages)


# Reference SQL (DuckDB).
AUDIT_MESSAGE_CHUNKS_SQL = """
SELECT message_id, CAST(k + 1 AS INTEGER) AS chunk_no, logged_at, source, message_type,
  substring(message, k * 4000 + 1, 4000) AS message
FROM log_messages, range(0, CAST(ceil(length(message) / 4000) AS BIGINT)) t(k)
WHERE length(message) > 0
"""

MESSAGE_SUMMARY_SQL = """
SELECT source, message_type, count(*) AS messages,
  count(*) FILTER (WHERE message IS NULL OR message = '') AS empty_messages,
  CAST(sum(coalesce(length(message), 0)) AS BIGINT) AS total_chars,
  CAST(sum(ceil(coalesce(length(message), 0) / 4000)) AS BIGINT) AS chunks,
  max(logged_at) AS last_logged_at
FROM log_messages GROUP BY source, message_type
"""

LATE_MESSAGES_SQL = """
WITH w AS (SELECT message_id, logged_at,
  max(logged_at) OVER (ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max
  FROM log_messages)
SELECT message_id, logged_at, previous_max,
  CAST((epoch_us(previous_max) - epoch_us(logged_at)) // 1000000 AS BIGINT) AS lag_seconds
FROM w WHERE logged_at < previous_max
"""

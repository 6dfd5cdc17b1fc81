"""Loading raw extracts into keyed detail tables, and checking them.

``load_detail_layer`` reads each extract with its declared schema, drops
rows missing a required value, keeps one copy of repeated lines,
quarantines rows whose key arrives with different values or whose text is
longer than declared, upserts the rest into the keyed detail table and
logs each load.  ``constraint_report`` counts the same violations without
changing anything.

Detail tables are partitioned by the date in their key; an upsert reads
and rewrites only the partitions of the batch's dates.  Where these hold rows,
it writes from a checkpointed copy of the merged rows, so a partition is never
overwritten while it is read and reruns of the same extracts change nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.text import strip_fraction
from ledgerflow.operators.merge import upsert_table
from ledgerflow.plans.turnover import LOCAL_CODES
from ledgerflow.schemas import ACCOUNTS, EXTRACTS, RATES, TableSpec
from ledgerflow.session import checkpoint_dir, source_warehouse
from ledgerflow.sinks.logs import append_rows, clock_record_id, now, path_exists
from ledgerflow.sources.values import empty_frame, literal_rows

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("insert_start_time", T.TimestampNTZType()),
    T.StructField("insert_end_time", T.TimestampNTZType()),
    T.StructField("table_of_insert", T.StringType()),
    T.StructField("insert_size", T.LongType()),
    T.StructField("time_cost", T.StringType()),
])

SUMMARY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_null_required", T.LongType()),
    T.StructField("rows_repeated", T.LongType()),
    T.StructField("rows_conflicting", T.LongType()),
    T.StructField("rows_loaded", T.LongType()),
])

NULL_REQUIRED = "null_required"
CONFLICTING_KEY = "conflicting_key"
TOO_LONG = "too_long"
UNREADABLE = "unreadable"

# Column of an extract that says where and why a line could not be read, and
# NULL for other lines.  Its number tells such lines apart.
UNREAD = "unread"
UNREAD_TYPE = "struct<number:bigint,file:string,line:string,reason:string>"


def read_extract(spark: SparkSession, source_dir: str, spec: TableSpec) -> DataFrame:
    """An extract read with its declared schema."""
    return spark.read.schema(spec.schema).parquet(f"{source_dir.rstrip('/')}/{spec.name}.parquet")


def prepared(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Column clean-up applied before any check: ``pair_account`` loses a
    trailing ``.0`` when the extract read the code as a number."""
    if "pair_account" in spec.columns:
        df = df.withColumn("pair_account", strip_fraction("pair_account"))
    return df.select(*spec.columns, *_unread(df))


def _unread(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c == UNREAD]


def too_long(spec: TableSpec) -> F.Column:
    cond = F.lit(False)
    for c, n in spec.lengths.items():
        cond = cond | F.coalesce(F.length(c) > n, F.lit(False))
    return cond


def classify(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Distinct rows with ``k`` (their number of raw lines) and ``reason``:
    NULL for rows to load, else why the row is not loaded.

    The extract is read once and shuffled once, by key; incomplete rows, which
    may lack a key, are dealt by their content.  Lines with ``unread`` keep it
    and stay one row each."""
    missing = F.lit(False)
    for c in spec.required:
        missing = missing | F.col(c).isNull()
    apart = F.when(missing, F.struct(F.xxhash64(*spec.columns), *[F.lit(None)] * 3).cast(UNREAD_TYPE))
    dealt = df.select(*spec.columns, F.coalesce(*_unread(df), apart).alias("_apart"))
    same_key = [*spec.keys, "_apart"]
    per_row = dealt.repartition(*same_key).groupBy(*spec.columns, "_apart").agg(F.count(F.lit(1)).alias("k"))
    variants = F.count(F.lit(1)).over(Window.partitionBy(*same_key))
    is_unread = F.col("_apart.reason").isNotNull()
    reason = (F.when(is_unread, F.lit(UNREADABLE))
              .when(F.col("_apart").isNotNull(), F.lit(NULL_REQUIRED))
              .when(F.col("_variants") > 1, F.lit(CONFLICTING_KEY))
              .when(too_long(spec), F.lit(TOO_LONG)))
    return per_row.withColumn("_variants", variants).select(
        *spec.columns, "k", reason.alias("reason"), *(F.when(is_unread, F.col("_apart")).alias(c) for c in _unread(df)))


def load_summary(classified: DataFrame, table_name: str) -> DataFrame:
    r = F.col("reason")
    return classified.agg(
        F.lit(table_name).alias("table_name"),
        F.sum("k").cast("long").alias("rows_read"),
        F.sum(F.when(r == NULL_REQUIRED, F.col("k")).otherwise(0)).cast("long").alias("rows_null_required"),
        F.sum(F.when(r.isNull() | (r != NULL_REQUIRED), F.col("k") - 1).otherwise(0)).cast("long")
        .alias("rows_repeated"),
        F.count_if(r.isin(CONFLICTING_KEY, TOO_LONG)).cast("long").alias("rows_conflicting"),
        F.count_if(r.isNull()).cast("long").alias("rows_loaded"))


class DetailTable:
    """A keyed detail table stored as Parquet partitioned by its key's date.

    Every extract key holds a date (posting day, snapshot day or version
    start), so an upsert only touches the partitions of the dates in the
    batch: it reads those partitions, merges the batch in, cuts the lineage
    with a reliable checkpoint (the partitions are about to be replaced)
    and overwrites exactly those partitions.  Dates without stored rows take
    the batch as it is.  Other dates are not read or written.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark, self.spec = spark, spec
        self.path = f"{root.rstrip('/')}/{spec.name}"
        self.date_col = next(k for k in spec.keys
                             if isinstance(spec.schema[k].dataType, T.DateType))

    def current(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return empty_frame(self.spark, self.spec.schema)
        return self.spark.read.schema(self.spec.schema).parquet(self.path).select(*self.spec.columns)

    def upsert(self, batch: DataFrame) -> None:
        """Upsert ``batch`` by key: matched keys take the batch row whole."""
        batch = batch.select(*self.spec.columns)
        dates = [r[0] for r in batch.select(self.date_col).distinct().collect()]
        if not dates:
            return
        touched, merged = self.current().where(F.col(self.date_col).isin(dates)), batch
        if not touched.isEmpty():
            checkpoint_dir(self.spark)
            merged = upsert_table(touched, batch, list(self.spec.keys)).checkpoint(eager=True)
        (merged.hint("rebalance", self.date_col).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(self.date_col)
         .parquet(self.path))


def load_extract(spark: SparkSession, df: DataFrame, spec: TableSpec, warehouse: str) -> tuple:
    """Load one extract; returns (summary row, load-log row).

    The quarantine holds what the table's latest load rejected, and
    ``unreadable_lines`` the lines that came with ``unread``.

    The classified rows feed all outputs (summary, rejected rows, detail
    table), so they are computed once and kept on the executors for the
    duration of the load; a lost executor only recomputes its share.
    """
    started = now()
    classified = classify(prepared(df, spec), spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        summary = load_summary(classified, spec.name).collect()[0]
        if UNREAD in classified.columns:
            (classified.where(F.col("reason") == UNREADABLE).select(f"{UNREAD}.file", f"{UNREAD}.line", f"{UNREAD}.reason")
             .write.mode("overwrite").parquet(f"{warehouse}/unreadable_lines/{spec.name}"))
        (classified.where(F.col("reason") != UNREADABLE).drop(UNREAD).withColumn("table_name", F.lit(spec.name))
         .write.mode("overwrite").parquet(f"{warehouse}/quarantine/{spec.name}"))
        table = DetailTable(spark, f"{warehouse}/detail", spec)
        table.upsert(classified.where(F.col("reason").isNull()))
    finally:
        classified.unpersist()
    finished = now()
    log_row = (clock_record_id(), started, finished, spec.name, int(summary["rows_loaded"]),
               str(finished - started))
    return tuple(summary), log_row


def load_all(spark: SparkSession, warehouse: str, load: Callable[[TableSpec], tuple[tuple, tuple]],
             summary_schema: T.StructType, parallel: int = 6) -> DataFrame:
    """Load the six extracts and log it; one summary row per table.

    The tables are independent, so up to ``parallel`` loads run as
    concurrent Spark jobs (each writes only its own quarantine and detail
    folders).  The load log is appended once, after all loads finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = list(pool.map(load, EXTRACTS))
    append_rows(spark, f"{warehouse}/insert_log", [log for _, log in results], LOAD_LOG_SCHEMA)
    return literal_rows(spark, [summary for summary, _ in results], summary_schema)


def run_load_detail_layer(spark: SparkSession, source_dir: str,
                          warehouse: str | None = None, parallel: int = 6) -> DataFrame:
    """Load the six extracts of a folder of Parquet tables."""
    wh = warehouse or source_warehouse(spark, source_dir)
    return load_all(spark, wh, lambda spec: load_extract(spark, read_extract(spark, source_dir, spec), spec, wh),
                    SUMMARY_SCHEMA, parallel)


def constraint_violations(df: DataFrame, spec: TableSpec, rates: DataFrame | None = None) -> DataFrame:
    """(table_name, rule, column_name, violations) of one raw extract,
    zero counts left out.  One aggregation per rule family."""
    df = prepared(df, spec)
    spark = df.sparkSession
    aggs = [F.count_if(F.col(c).isNull()).alias(f"null|{c}") for c in spec.required]
    aggs += [F.count_if(F.length(c) > n).alias(f"length|{c}") for c, n in spec.lengths.items()]
    if spec.name == ACCOUNTS.name:
        aggs.append(F.count_if(~F.coalesce(F.col("char_type").isin("A", "P"), F.lit(False)))
                    .alias("char_type|char_type"))
    counts = df.agg(*aggs)
    pairs = F.explode(F.array(*[F.struct(F.lit(a.split("|")[0]).alias("rule"),
                                         F.lit(a.split("|")[1]).alias("column_name"),
                                         F.col(f"`{a}`").cast("long").alias("violations"))
                                for a in counts.columns]))
    rows = counts.select(pairs.alias("p")).select("p.*")
    dup = (df.groupBy(*spec.keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
           .agg(F.lit("duplicate_key").alias("rule"), F.lit(",".join(spec.keys)).alias("column_name"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")))
    rows = rows.unionByName(dup)
    if spec.name == ACCOUNTS.name and rates is not None:
        rated = rates.where(F.col("reduced_cource").isNotNull()).select("currency_rk").distinct()
        foreign = df.where(~F.coalesce(F.col("currency_code").isin(*LOCAL_CODES), F.lit(False)))
        missing = foreign.join(rated, "currency_rk", "left_anti").agg(
            F.lit("missing_rate").alias("rule"), F.lit("currency_rk").alias("column_name"),
            F.count(F.lit(1)).cast("long").alias("violations"))
        rows = rows.unionByName(missing)
    return rows.where(F.col("violations") > 0).select(
        F.lit(spec.name).alias("table_name"), "rule", "column_name", "violations")


def run_constraint_report(spark: SparkSession, source_dir: str) -> DataFrame:
    rates = read_extract(spark, source_dir, RATES)
    out = None
    for spec in EXTRACTS:
        part = constraint_violations(read_extract(spark, source_dir, spec), spec, rates)
        out = part if out is None else out.unionByName(part)
    return out


def _load_sql(spec: TableSpec) -> str:
    cols = ", ".join(spec.columns)
    src = f"SELECT * REPLACE (regexp_replace(pair_account, '\\.0$', '') AS pair_account) FROM {spec.name}" \
        if "pair_account" in spec.columns else f"SELECT * FROM {spec.name}"
    missing = " OR ".join(f"{c} IS NULL" for c in spec.required)
    longs = " OR ".join(f"coalesce(length({c}) > {n}, false)" for c, n in spec.lengths.items()) or "false"
    keys = ", ".join(spec.keys)
    return f"""
SELECT '{spec.name}' AS table_name,
  (SELECT count(*) FROM {spec.name}) AS rows_read,
  (SELECT count(*) FROM ({src}) WHERE {missing}) AS rows_null_required,
  (SELECT count(*) FROM ({src}) WHERE NOT ({missing}))
    - (SELECT count(*) FROM (SELECT DISTINCT * FROM ({src}) WHERE NOT ({missing}))) AS rows_repeated,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM ({src}) WHERE NOT ({missing})) d
   WHERE ({keys}) IN (SELECT {keys} FROM (SELECT DISTINCT * FROM ({src}) WHERE NOT ({missing}))
                      GROUP BY {keys} HAVING count(*) > 1) OR {longs}) AS rows_conflicting,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM ({src}) WHERE NOT ({missing})) d
   WHERE NOT (({keys}) IN (SELECT {keys} FROM (SELECT DISTINCT * FROM ({src}) WHERE NOT ({missing}))
                           GROUP BY {keys} HAVING count(*) > 1) OR {longs})) AS rows_loaded"""


# Reference SQL (DuckDB) of the load summary.
LOAD_DETAIL_LAYER_SQL = "\nUNION ALL\n".join(_load_sql(s) for s in EXTRACTS)


def _constraint_sql(spec: TableSpec) -> str:
    src = f"(SELECT * REPLACE (regexp_replace(pair_account, '\\.0$', '') AS pair_account) FROM {spec.name})" \
        if "pair_account" in spec.columns else spec.name
    parts = [f"SELECT '{spec.name}' AS table_name, 'null' AS rule, '{c}' AS column_name, "
             f"count(*) AS violations FROM {src} WHERE {c} IS NULL" for c in spec.required]
    parts += [f"SELECT '{spec.name}', 'length', '{c}', count(*) FROM {src} WHERE length({c}) > {n}"
              for c, n in spec.lengths.items()]
    keys = ", ".join(spec.keys)
    parts.append(f"SELECT '{spec.name}', 'duplicate_key', '{','.join(spec.keys)}', coalesce(sum(n), 0) "
                 f"FROM (SELECT count(*) AS n FROM {src} GROUP BY {keys} HAVING count(*) > 1)")
    if spec.name == ACCOUNTS.name:
        parts.append(f"SELECT '{spec.name}', 'char_type', 'char_type', count(*) FROM {src} "
                     f"WHERE NOT coalesce(char_type IN ('A', 'P'), false)")
        parts.append(f"SELECT '{spec.name}', 'missing_rate', 'currency_rk', count(*) FROM {src} a "
                     f"WHERE NOT coalesce(currency_code IN ('643', '810'), false) AND NOT EXISTS "
                     f"(SELECT 1 FROM md_exchange_rate_d r WHERE r.currency_rk = a.currency_rk "
                     f"AND r.reduced_cource IS NOT NULL)")
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB) of the constraint report.
CONSTRAINT_REPORT_SQL = ("SELECT * FROM (\n" + "\nUNION ALL\n".join(_constraint_sql(s) for s in EXTRACTS)
                         + "\n) WHERE violations > 0")


def accepted_sql(spec: TableSpec) -> str:
    """The rows of an extract that the load keeps, as a CTE named like the extract."""
    cols = ", ".join(spec.columns)
    cleaned = cols.replace("pair_account", "regexp_replace(pair_account, '\\.0$', '') AS pair_account")
    missing = " OR ".join(f"{c} IS NULL" for c in spec.required)
    longs = " OR ".join(f"coalesce(length({c}) > {n}, false)" for c, n in spec.lengths.items()) or "false"
    return f"""{spec.name} AS (SELECT {cols} FROM
  (SELECT *, count(*) OVER (PARTITION BY {", ".join(spec.keys)}) AS variants
   FROM (SELECT DISTINCT {cleaned} FROM main.{spec.name} WHERE NOT ({missing})))
  WHERE variants = 1 AND NOT ({longs}))"""

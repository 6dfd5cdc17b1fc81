"""Versioned dimensions: point-in-time views, interval checks, the rate
calendar and the cleaned chart of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import as_date
from ledgerflow.functions.money import RATE
from ledgerflow.functions.text import strip_fraction
from ledgerflow.operators.dedup import distinct_rows
from ledgerflow.operators.numbering import prefix_aggregate
from ledgerflow.operators.temporal import account_versions_as_of
from ledgerflow.sources.tables import SourceTables

AS_OF_DATE = "2018-02-15"
CALENDAR_START = "2017-12-01"
CALENDAR_END = "2018-03-31"
LEDGER_NAME_LENGTH = 153

# Entity key and validity columns of each versioned table.
VERSIONED_TABLES = {
    "md_account_d": ("account_rk", "data_actual_date", "data_actual_end_date"),
    "md_currency_d": ("currency_rk", "data_actual_date", "data_actual_end_date"),
    "md_exchange_rate_d": ("currency_rk", "data_actual_date", "data_actual_end_date"),
    "md_ledger_account_s": ("ledger_account", "start_date", "end_date"),
}


def run_account_versions_as_of(spark: SparkSession, source_dir: str, day=AS_OF_DATE) -> DataFrame:
    """Account attributes valid on one date, one row per account."""
    return account_versions_as_of(SourceTables(spark, source_dir).md_account_d, day)


def interval_issues(df: DataFrame, table_name: str, key: str, start: str, end: str) -> DataFrame:
    """Overlapping version pairs and open or reversed intervals of one table.

    Distinct rows are compared.  A pair is listed once, ordered by (start,
    end, row content).  Only versions whose start lies before the latest end
    of the entity's earlier versions can be the later member of a pair;
    those meet candidate earlier versions on (entity, year of the later
    start), the earlier row repeated for each year its interval covers up to
    the latest such start.
    """
    rows = distinct_rows(df).select(
        F.col(key).cast("string").alias("entity_key"), F.col(start).alias("s"),
        F.col(end).alias("e"),
        F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256).alias("rid"))
    proper = rows.where(F.col("e").isNotNull() & (F.col("s") <= F.col("e")))
    # Only versions that overlap some earlier version can start a pair: the
    # running maximum of earlier ends (computed without a per-entity window)
    # keeps the pair join to those, however many versions an entity has.
    flagged = prefix_aggregate(proper, ["entity_key"], ["s", "e", "rid"], "e", "_prev_end", "max")
    later = flagged.where(F.col("_prev_end") >= F.col("s")).drop("_prev_end")
    b = later.withColumn("year", F.year("s")).alias("b")
    # No pair lies in a year after the latest such start, so an open-ended
    # earlier version is repeated only up to that year.
    last_year = later.agg(F.max(F.year("s"))).first()[0]
    if last_year is None:
        a = proper.withColumn("year", F.lit(None).cast("int")).where(F.lit(False)).alias("a")
    else:
        span = F.sequence(F.year("s"), F.least(F.year("e"), F.lit(int(last_year))))
        a = (proper.where(F.year("s") <= int(last_year))
             .withColumn("year", F.explode(span)).alias("a"))
    before = ((F.col("a.s") < F.col("b.s"))
              | ((F.col("a.s") == F.col("b.s")) & (F.col("a.e") < F.col("b.e")))
              | ((F.col("a.s") == F.col("b.s")) & (F.col("a.e") == F.col("b.e"))
                 & (F.col("a.rid") < F.col("b.rid"))))
    pairs = a.join(b, (F.col("a.entity_key") == F.col("b.entity_key"))
                   & (F.col("a.year") == F.col("b.year")) & before
                   & (F.col("b.s") <= F.col("a.e")), "inner")
    overlaps = pairs.select(
        F.lit(table_name).alias("table_name"), F.col("a.entity_key").alias("entity_key"),
        F.lit("overlap").alias("issue"), F.col("a.s").alias("start_a"),
        F.col("a.e").alias("end_a"), F.col("b.s").alias("start_b"), F.col("b.e").alias("end_b"))
    singles = rows.where(F.col("e").isNull() | (F.col("e") < F.col("s"))).select(
        F.lit(table_name).alias("table_name"), "entity_key",
        F.when(F.col("e").isNull(), "open_end").otherwise("reversed").alias("issue"),
        F.col("s").alias("start_a"), F.col("e").alias("end_a"),
        F.lit(None).cast("date").alias("start_b"), F.lit(None).cast("date").alias("end_b"))
    return overlaps.unionByName(singles)


def validity_overlaps(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, (key, start, end) in VERSIONED_TABLES.items():
        part = interval_issues(tables[name], name, key, start, end)
        out = part if out is None else out.unionByName(part)
    return out


def run_validity_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return validity_overlaps({name: getattr(t, name) for name in VERSIONED_TABLES})


def rate_calendar(rates: DataFrame, first=CALENDAR_START, last=CALENDAR_END) -> DataFrame:
    """Per currency and day: the last rate that started on or before the day.

    An as-of lookup without a range join: calendar days and rate rows of
    one currency are merged into one ordered sequence, and each day takes
    the last rate row before it (``last(..., ignorenulls)``).  A window
    partition holds one currency's days and rate rows.
    """
    r = distinct_rows(rates).where(F.col("reduced_cource").isNotNull())
    source = F.struct(F.col("data_actual_date").alias("source_date"), F.col("id").alias("id"),
                      F.col("reduced_cource").cast(RATE).alias("rate"),
                      F.col("data_actual_end_date").alias("end"))
    rate_rows = r.select("currency_rk", F.col("data_actual_date").alias("d"),
                         F.lit(0).alias("kind"), F.col("id").alias("ord"), source.alias("src"))
    days = F.sequence(as_date(first), as_date(last), F.expr("INTERVAL 1 DAY"))
    day_rows = (r.select("currency_rk").distinct()
                .select("currency_rk", F.explode(days).alias("d"), F.lit(1).alias("kind"),
                        F.lit(None).cast("long").alias("ord"),
                        F.lit(None).cast(rate_rows.schema["src"].dataType).alias("src")))
    merged = rate_rows.unionByName(day_rows)
    w = (Window.partitionBy("currency_rk").orderBy("d", "kind", "ord")
         .rowsBetween(Window.unboundedPreceding, 0))
    filled = merged.withColumn("last_src", F.last("src", ignorenulls=True).over(w)).where(
        F.col("kind") == 1)
    s = F.col("last_src")
    stale = (F.when(s.isNull(), F.lit(None).cast("boolean"))
             .when(s["end"].isNull() | (F.col("d") > s["end"]), True).otherwise(False))
    return filled.select("currency_rk", F.col("d").alias("on_date"), s["rate"].alias("rate"),
                         s["source_date"].alias("source_date"), stale.alias("stale"))


def run_rate_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return rate_calendar(SourceTables(spark, source_dir).md_exchange_rate_d)


def ledger_clean(ledger: DataFrame) -> DataFrame:
    """The chart of accounts with codes read as numbers restored.

    ``pair_account`` loses one anchored trailing ``.0``; NULL stays NULL.
    ``name_too_long`` flags names over the declared length.
    """
    lowered = ledger.toDF(*[c.lower() for c in ledger.columns])
    cols = [strip_fraction("pair_account").alias(c) if c == "pair_account" else F.col(c)
            for c in lowered.columns]
    too_long = F.coalesce(F.length("ledger_account_name") > LEDGER_NAME_LENGTH, F.lit(False))
    return lowered.select(*cols, too_long.alias("name_too_long"))


def run_ledger_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger_clean(SourceTables(spark, source_dir).md_ledger_account_s)


# Reference SQL (DuckDB).
ACCOUNT_VERSIONS_AS_OF_SQL = """
WITH av AS (SELECT DISTINCT * FROM md_account_d
            WHERE data_actual_date <= DATE '2018-02-15' AND DATE '2018-02-15' <= data_actual_end_date),
t AS (SELECT * FROM av WHERE (account_rk, data_actual_date) IN
      (SELECT account_rk, max(data_actual_date) FROM av GROUP BY account_rk))
SELECT account_rk, max(data_actual_date) AS data_actual_date,
  CASE WHEN count(*) = 1 THEN max(data_actual_end_date) END AS data_actual_end_date,
  CASE WHEN count(*) = 1 THEN max(account_number) END AS account_number,
  CASE WHEN count(*) = 1 THEN upper(trim(max(char_type))) END AS char_type,
  CASE WHEN count(*) = 1 THEN max(currency_rk) END AS currency_rk,
  CASE WHEN count(*) = 1 THEN max(currency_code) END AS currency_code,
  count(*) > 1 AS conflict
FROM t GROUP BY account_rk
"""


def _overlap_sql(table: str, key: str, start: str, end: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST(a.{key} AS VARCHAR) AS entity_key, 'overlap' AS issue,
  a.{start} AS start_a, a.{end} AS end_a, b.{start} AS start_b, b.{end} AS end_b
FROM (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM {table})) a
JOIN (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM {table})) b
  ON a.{key} = b.{key} AND a.rid <> b.rid
 AND (a.{start} < b.{start} OR (a.{start} = b.{start} AND a.{end} < b.{end})
      OR (a.{start} = b.{start} AND a.{end} = b.{end} AND a.rid < b.rid))
 AND b.{start} <= a.{end} AND b.{start} <= b.{end} AND a.{start} <= a.{end}
UNION ALL
SELECT '{table}', CAST({key} AS VARCHAR), CASE WHEN {end} IS NULL THEN 'open_end' ELSE 'reversed' END,
  {start}, {end}, NULL, NULL
FROM (SELECT DISTINCT * FROM {table}) WHERE {end} IS NULL OR {end} < {start}"""


VALIDITY_OVERLAPS_SQL = "\nUNION ALL\n".join(
    _overlap_sql(t, *cols) for t, cols in VERSIONED_TABLES.items())

RATE_CALENDAR_SQL = """
WITH r AS (SELECT DISTINCT * FROM md_exchange_rate_d WHERE reduced_cource IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS on_date FROM range(DATE '2017-12-01', DATE '2018-04-01', INTERVAL 1 DAY) t(d)),
grid AS (SELECT c.currency_rk, days.on_date FROM (SELECT DISTINCT currency_rk FROM r) c, days),
pick AS (
  SELECT g.currency_rk, g.on_date,
    (SELECT arg_max(r, (r.data_actual_date, r.id)) FROM r
     WHERE r.currency_rk = g.currency_rk AND r.data_actual_date <= g.on_date) AS s
  FROM grid g)
SELECT currency_rk, on_date, CAST(s.reduced_cource AS DECIMAL(18,8)) AS rate,
  s.data_actual_date AS source_date,
  CASE WHEN s IS NULL THEN NULL
       WHEN s.data_actual_end_date IS NULL OR on_date > s.data_actual_end_date THEN true
       ELSE false END AS stale
FROM pick
"""

LEDGER_CLEAN_SQL = """
SELECT * REPLACE (regexp_replace(pair_account, '\\.0$', '') AS pair_account),
  coalesce(length(ledger_account_name) > 153, false) AS name_too_long
FROM md_ledger_account_s
"""

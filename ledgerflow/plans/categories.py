"""Athlete counts per discipline, against the discipline lookup.

A few disciplines hold most athlete rows, so every job aggregates the
athletes first (map-side combined per discipline) and only then meets the
lookup.  The lookup is broadcast after a size check on its raw rows; the
aggregated athlete side is left to AQE, which broadcasts it when its
runtime size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.text import WHITE_SPACE, normal_form
from ledgerflow.operators.joins import broadcast_if_small
from ledgerflow.session import source_warehouse
from ledgerflow.sinks.files import write_csv
from ledgerflow.sources.csv import read_csv_text
from ledgerflow.sources.tables import SourceTables


def category_counts(athletes: DataFrame, column: str = "discipline") -> DataFrame:
    """Rows per lower-cased category, NULL first then ascending.

    Only case is folded.  The NULL group counts 0, as ``count(column)``
    skips NULLs.
    """
    agg = athletes.groupBy(F.lower(column).alias(column)).agg(
        F.count(column).alias("count"))
    return agg.orderBy(F.col(column).asc_nulls_first())


def category_counts_literal(athletes: DataFrame, column: str = "discipline") -> DataFrame:
    """Grouped by the stored value, shown lower-cased: case variants repeat."""
    agg = athletes.groupBy(column).agg(F.count(column).alias("count"))
    shown = agg.select(F.lower(column).alias(column), "count")
    return shown.orderBy(F.col(column).asc_nulls_first(), "count")


def _lower_counts(athletes: DataFrame) -> DataFrame:
    return (athletes.where(F.col("discipline").isNotNull())
            .groupBy(F.lower("discipline").alias("discipline"))
            .agg(F.count(F.lit(1)).alias("n")))


def category_counts_in_lookup(athletes: DataFrame, lookup: DataFrame,
                              literal: bool = False) -> DataFrame:
    """Counts for exactly the lookup's disciplines, 0 when absent.

    With ``literal=True`` each lookup row adds one to its discipline, as a
    union of the lookup with the athletes would.
    """
    per_lookup = lookup.groupBy("discipline").agg(F.count(F.lit(1)).alias("m"))
    counts = _lower_counts(athletes)
    rows = per_lookup.join(counts, "discipline", "left")
    n = F.coalesce("n", F.lit(0))
    total = n + F.col("m") if literal else n
    return rows.select("discipline", total.cast("long").alias("count"))


def category_counts_normalized(athletes: DataFrame) -> DataFrame:
    """Counts per normal form (case and white space folded), blank values
    left out, with the number of distinct stored spellings."""
    per_spelling = (athletes.where(F.col("discipline").isNotNull())
                    .groupBy("discipline").agg(F.count(F.lit(1)).alias("n")))
    norm = per_spelling.withColumn("norm", normal_form("discipline")).where(F.col("norm") != "")
    return norm.groupBy(F.col("norm").alias("discipline")).agg(
        F.sum("n").cast("long").alias("count"), F.count(F.lit(1)).alias("variants"))


def unknown_disciplines(athletes: DataFrame, lookup: DataFrame) -> DataFrame:
    """Normal forms of athlete disciplines that the lookup does not know."""
    per_spelling = (athletes.where(F.col("discipline").isNotNull())
                    .groupBy("discipline").agg(F.count(F.lit(1)).alias("n")))
    norm = per_spelling.withColumn("norm", normal_form("discipline")).where(F.col("norm") != "")
    per_norm = norm.groupBy(F.col("norm").alias("norm")).agg(
        F.sum("n").cast("long").alias("rows"), F.min("discipline").alias("example"))
    known = broadcast_if_small(lookup.select(F.col("discipline").alias("norm")).distinct(),
                               size_of=lookup)
    return per_norm.join(known, "norm", "left_anti").select(
        F.col("norm").alias("discipline"), "rows", "example")


def season_counts(athletes: DataFrame, lookup: DataFrame) -> DataFrame:
    """Athlete rows per season, joining athletes to lookup rows by normal form."""
    per_norm = (athletes.where(F.col("discipline").isNotNull())
                .groupBy(normal_form("discipline").alias("discipline"))
                .agg(F.count(F.lit(1)).alias("n")))
    joined = lookup.select("discipline", "season").join(
        per_norm, "discipline", "left")
    return joined.groupBy("season").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("athletes"),
        F.count_distinct(F.when(F.col("n") > 0, F.col("discipline"))).alias("disciplines"))


def approx_athletes_by_discipline(athletes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct athletes per normal form (HyperLogLog++)."""
    norm = athletes.select(normal_form("discipline").alias("discipline"), "athlete_id")
    return (norm.where(F.col("discipline") != "")
            .groupBy("discipline")
            .agg(F.approx_count_distinct("athlete_id", rsd).cast("double").alias("athletes")))


def athlete_register(athletes: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per athlete and season, the discipline in normal form; ``reason`` is set for athletes that have no season.

    Rows with one ``athlete_id`` are copies.  A discipline that the lookup lists for several seasons gives a row for each.
    """
    clean = athletes.dropDuplicates(["athlete_id"]).withColumn("discipline", normal_form("discipline"))
    seasons = broadcast_if_small(lookup.select("discipline", "season").distinct(), size_of=lookup)
    reason = (F.when(F.coalesce("discipline", F.lit("")) == "", "no discipline")
              .when(F.col("season").isNull(), "unknown discipline"))
    return clean.join(seasons, "discipline", "left").select(
        "athlete_id", "full_name", "discipline", "season", "country", "sex", "birth_date", reason.alias("reason"))


def run_athlete_register_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the stored register and its side table of athletes whose discipline is unknown; return the register."""
    t = SourceTables(spark, source_dir)
    wh = warehouse or source_warehouse(spark, source_dir)
    rows = athlete_register(t.athletes, t.disciplines)
    _save(rows.where(F.col("reason").isNotNull()), f"{wh}/athlete_register_quarantine")
    return _save(rows.where(F.col("reason").isNull()).drop("reason"), f"{wh}/athlete_register")


def _save(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def run_category_counts(spark: SparkSession, source_dir: str,
                        warehouse: str | None = None) -> DataFrame:
    """Counts saved as Parquet; returns the saved rows in order."""
    wh = warehouse or source_warehouse(spark, source_dir)
    saved = _save(category_counts(SourceTables(spark, source_dir).athletes),
                  f"{wh}/category_counts")
    return saved.orderBy(F.col("discipline").asc_nulls_first())


def run_category_counts_literal(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_counts_literal(SourceTables(spark, source_dir).athletes)


def run_category_counts_in_lookup(spark: SparkSession, source_dir: str,
                                  warehouse: str | None = None) -> DataFrame:
    t = SourceTables(spark, source_dir)
    wh = warehouse or source_warehouse(spark, source_dir)
    return _save(category_counts_in_lookup(t.athletes, t.disciplines),
                 f"{wh}/category_counts_in_lookup")


def run_category_counts_in_lookup_literal(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return category_counts_in_lookup(t.athletes, t.disciplines, literal=True)


def run_category_counts_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_counts_normalized(SourceTables(spark, source_dir).athletes)


def run_unknown_disciplines(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return unknown_disciplines(t.athletes, t.disciplines)


def run_season_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return season_counts(t.athletes, t.disciplines)


def run_approx_athletes_by_discipline(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_athletes_by_discipline(SourceTables(spark, source_dir).athletes)


def export_lookup(lookup: DataFrame, folder: str) -> None:
    """The lookup as one tab-separated CSV file with a header, replacing the folder."""
    write_csv(lookup, folder, sep="\t", single_file=True)


def run_disciplines_export(spark: SparkSession, source_dir: str,
                           warehouse: str | None = None) -> DataFrame:
    """Export the lookup and return the file read back, every value as text."""
    wh = warehouse or source_warehouse(spark, source_dir)
    folder = f"{wh}/exports/disciplines"
    export_lookup(SourceTables(spark, source_dir).disciplines, folder)
    return read_csv_text(spark, folder, sep="\t")


# Reference SQL (DuckDB).  The normal form folds case and white space.
_NORMAL = f"trim(regexp_replace(lower(discipline), '{WHITE_SPACE}+', ' ', 'g'), ' ')"

CATEGORY_COUNTS_SQL = """
SELECT lower(discipline) AS discipline, count(discipline) AS count
FROM athletes GROUP BY 1
"""

CATEGORY_COUNTS_LITERAL_SQL = """
SELECT lower(discipline) AS discipline, count(discipline) AS count
FROM athletes GROUP BY athletes.discipline
"""

CATEGORY_COUNTS_IN_LOOKUP_SQL = """
SELECT d.discipline, (SELECT count(*) FROM athletes a WHERE lower(a.discipline) = d.discipline) AS count
FROM (SELECT DISTINCT discipline FROM disciplines) d
"""

CATEGORY_COUNTS_IN_LOOKUP_LITERAL_SQL = """
SELECT d.discipline,
  (SELECT count(*) FROM athletes a WHERE lower(a.discipline) = d.discipline)
  + (SELECT count(*) FROM disciplines l WHERE l.discipline = d.discipline) AS count
FROM (SELECT DISTINCT discipline FROM disciplines) d
"""

CATEGORY_COUNTS_NORMALIZED_SQL = f"""
SELECT {_NORMAL} AS discipline, count(*) AS count, count(DISTINCT discipline) AS variants
FROM athletes WHERE discipline IS NOT NULL AND {_NORMAL} <> '' GROUP BY 1
"""

UNKNOWN_DISCIPLINES_SQL = f"""
SELECT {_NORMAL} AS discipline, count(*) AS rows, min(discipline) AS example
FROM athletes
WHERE discipline IS NOT NULL AND {_NORMAL} <> ''
  AND {_NORMAL} NOT IN (SELECT discipline FROM disciplines)
GROUP BY 1
"""

ATHLETE_REGISTER_REFRESH_SQL = f"""
SELECT DISTINCT athlete_id, full_name, l.discipline, season, country, sex, birth_date
FROM (SELECT * EXCLUDE discipline, {_NORMAL} AS normal FROM athletes) JOIN disciplines l ON l.discipline = normal
WHERE normal <> ''
"""

SEASON_COUNTS_SQL = f"""
WITH j AS (SELECT l.season, l.discipline, a.athlete_id
           FROM disciplines l LEFT JOIN athletes a ON {_NORMAL.replace('discipline', 'a.discipline')} = l.discipline)
SELECT season, count(athlete_id) AS athletes,
  count(DISTINCT CASE WHEN athlete_id IS NOT NULL THEN discipline END) AS disciplines
FROM j GROUP BY season
"""

DISCIPLINES_EXPORT_SQL = """
SELECT CAST(row_id AS VARCHAR) AS row_id, discipline, season FROM disciplines
"""

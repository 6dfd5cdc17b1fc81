"""Bank extracts as files: CSV read-back checks and CSV-to-Parquet copies.

``csv_readback`` reads a folder of ``<table>.csv`` files (each routed to
its table by file stem, decoded with the table's encoding, columns named by
position from the declared schema, header skipped) and compares every row
with the source table by a content hash.  ``csv_to_parquet`` converts a
text CSV extract into a Parquet copy that reads back as the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schemas import SPECS, TableSpec
from ledgerflow.sources.csv import list_routed_files, read_csv_positional, read_csv_text


def row_hash(df: DataFrame) -> F.Column:
    """A content hash of a typed row (NULLs and types included)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)


def routed_tables(spark: SparkSession, folder: str,
                  specs: dict[str, TableSpec] = SPECS) -> dict[str, list[str]]:
    """Table name -> paths of the CSV files under a folder whose stem names the table."""
    tables: dict[str, list[str]] = {}
    for r in list_routed_files(spark, folder).collect():
        if r["table_name"] in specs:
            tables.setdefault(r["table_name"], []).append(r["path"])
    return tables


def csv_readback(spark: SparkSession, variants: dict[str, str],
                 sources: dict[str, DataFrame], specs: dict[str, TableSpec] = SPECS) -> DataFrame:
    """Per variant folder and read-back row: its hash and whether it equals a
    source row ('ok') or not ('diff')."""
    out = None
    for variant, folder in variants.items():
        for table, paths in sorted(routed_tables(spark, folder, specs).items()):
            spec = specs[table]
            back = read_csv_positional(spark, paths, spec.schema, sep=";", encoding=spec.encoding)
            src = sources[table].select(*spec.columns)
            src_hashes = src.select(row_hash(src).alias("row_hash")).distinct().withColumn(
                "_known", F.lit(True))
            hashed = back.select(row_hash(back).alias("row_hash"))
            part = hashed.join(src_hashes, "row_hash", "left").select(
                F.lit(variant).alias("variant"), F.lit(table).alias("table_name"), "row_hash",
                F.when(F.col("_known"), "ok").otherwise("diff").alias("status"))
            out = part if out is None else out.unionByName(part)
    return out


def csv_to_parquet(spark: SparkSession, csv_path: str, parquet_folder: str,
                   sep: str = ";") -> DataFrame:
    """Copy a CSV extract (header names, every column text) to Parquet,
    replacing any earlier copy, and return the copy read back."""
    read_csv_text(spark, csv_path, sep=sep).write.mode("overwrite").parquet(parquet_folder)
    return spark.read.parquet(parquet_folder)

"""CSV extracts.

* ``read_csv_text``       header row as names, every column as text
* ``read_csv_positional`` header row skipped, columns named by position from
                          a declared schema and cast to its types
* ``read_csv_checked``    the same, and which fields of a line are unreadable
* ``list_routed_files``   a folder's ``<table>.csv`` files with the table that
                          each one's stem names

Spark's CSV reader accepts CR, LF and CRLF line ends when ``lineSep`` is
left unset, and decodes cp866 once legacy Java charsets are allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.text import file_stem

# Encodings outside Spark's default list need this switch.
LEGACY_CHARSETS = "spark.sql.legacy.javaCharsets"


def allow_charset(spark: SparkSession, encoding: str) -> None:
    if encoding.lower().replace("-", "") not in ("utf8", "usascii", "iso88591", "utf16"):
        spark.conf.set(LEGACY_CHARSETS, "true")


def read_csv_text(spark: SparkSession, path: str, sep: str = ";",
                  encoding: str = "UTF-8") -> DataFrame:
    """Read with the header as column names and every value as text.

    Empty fields become NULL.  No type is inferred.
    """
    allow_charset(spark, encoding)
    return (spark.read.option("header", True).option("sep", sep)
            .option("encoding", encoding).option("inferSchema", False)
            .option("multiLine", False).csv(path))


def text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema])


def cast_to_schema(df: DataFrame, schema: T.StructType, date_pattern: str = "yyyy-MM-dd",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast text columns to a declared schema, next to those to ``keep``; unparsable values become NULL."""
    cols = []
    for field in schema:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            cols.append(c.alias(field.name))
        elif isinstance(field.dataType, T.DateType):
            cols.append(F.try_to_date(c, date_pattern).alias(field.name))
        else:
            cols.append(c.try_cast(field.dataType).alias(field.name))
    return df.select(*cols, *keep)


def read_csv_positional(spark: SparkSession, path: str | list[str], schema: T.StructType,
                        sep: str = ";", encoding: str = "UTF-8",
                        date_pattern: str = "yyyy-MM-dd") -> DataFrame:
    """Skip the header row, name columns by position, cast to ``schema``."""
    allow_charset(spark, encoding)
    raw = (spark.read.schema(text_schema(schema)).option("header", True)
           .option("enforceSchema", True).option("sep", sep)
           .option("encoding", encoding).csv(path))
    return cast_to_schema(raw, schema, date_pattern)


def read_csv_checked(spark: SparkSession, paths: list[str], schema: T.StructType, sep: str = ";",
                     encoding: str = "UTF-8", date_pattern: str = "yyyy-MM-dd") -> DataFrame:
    """Read by position and tell which fields could not be read.

    Besides the typed columns, each line has its ``file`` and ``unreadable``:
    the names of the columns whose field holds something other than a value of
    the declared type, or empty text.  ``line`` holds the fields of a line with
    such columns as JSON text.
    """
    allow_charset(spark, encoding)
    raw = (spark.read.schema(text_schema(schema)).option("header", True).option("enforceSchema", True)
           .option("sep", sep).option("encoding", encoding).csv(paths))
    names = schema.fieldNames()
    rows = raw.select(F.struct(*names).alias("raw"), F.col("_metadata.file_path").alias("file"))
    rows = cast_to_schema(rows.select("raw.*", "raw", "file"), schema, date_pattern, keep=("raw", "file"))
    bad = F.concat_ws(", ", *(F.when(F.col(f"raw.{c}").isNotNull() & F.col(c).isNull(), F.lit(c)) for c in names))
    return rows.select(*names, "file", F.when(bad != "", F.to_json("raw")).alias("line"), bad.alias("unreadable"))


def list_routed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Paths of the CSV files in a folder with the table each one feeds.

    Only file metadata is read (``binaryFile`` with the content column
    pruned), so listing stays cheap for large files.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").option("recursiveFileLookup", True)
             .load(folder).select("path"))
    return files.select("path", file_stem("path").alias("table_name"))

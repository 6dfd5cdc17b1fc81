"""CSV and Parquet exports.

Exports write in parallel.  Only a small export that must be one file is
brought to one partition (``single_file=True``); large tables keep their
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.session import fresh_folder
from ledgerflow.sources.csv import allow_charset


def plain_text(df: DataFrame) -> DataFrame:
    """Every column as text: dates ISO, decimals in plain notation.

    Casting a decimal to text keeps plain notation, whereas the CSV writer
    would print a decimal zero as ``0E-8``.
    """
    cols = []
    for f in df.schema:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, folder: str, sep: str = ";", header: bool = True,
              single_file: bool = False, mode: str = "overwrite",
              encoding: str = "UTF-8", line_end: str = "\n") -> None:
    """Write ``df`` as CSV files in ``folder``; NULL and empty text are empty fields.

    Values are written as plain text (see ``plain_text``); leading and
    trailing blanks of values are kept.
    """
    allow_charset(df.sparkSession, encoding)
    out = plain_text(df)
    if single_file:
        out = out.coalesce(1)
    (out.write.mode(mode).option("sep", sep).option("header", header)
     .option("encoding", encoding).option("lineSep", line_end).option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(folder))


def write_csv_file(df: DataFrame, path: str, sep: str = ";") -> None:
    """Write a small result as one CSV file with a header, named exactly ``path``; a file there is replaced."""
    spark = df.sparkSession
    folder = fresh_folder(spark, "csv-file")
    write_csv(df, folder, sep=sep, single_file=True)
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    source, target = hadoop.Path(folder), hadoop.Path(path)
    files = source.getFileSystem(conf)
    part = files.globStatus(hadoop.Path(source, "part-*"))[0].getPath()
    hadoop.FileUtil.copy(files, part, target.getFileSystem(conf), target, True, True, conf)


def write_parquet(df: DataFrame, folder: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(folder)

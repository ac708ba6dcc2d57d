"""CSV import and export with lossless text.

Text keeps commas, quotes (doubled), line breaks, surrounding spaces and empty
strings; NULL is written as a marker distinct from the empty string.
Values are read under a declared schema and a value that does not fit the
schema fails the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.schemas import TABLES

NULL_MARKER = "\\N"
# Text that looks like the marker is written with one more backslash.
_LIKE_MARKER = r"^\\+N\z"

WRITE_OPTIONS = {
    "header": "true", "escape": '"', "quote": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER, "emptyValue": '""', "dateFormat": "yyyy-MM-dd",
}

READ_OPTIONS = {
    "header": "true", "escape": '"', "quote": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER, "emptyValue": "", "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST", "enforceSchema": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 CSV files with a header under ``path``."""
    df = df.withColumns({c: F.when(F.col(c).rlike(_LIKE_MARKER), F.concat(F.lit("\\"), c)).otherwise(F.col(c))
                         for c, kind in df.dtypes if kind == "string"})
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema, multi_line: bool = True) -> DataFrame:
    """Read CSV written by ``write_csv`` (or any RFC 4180 file with a header)
    under ``schema``.  ``multi_line`` allows quoted line breaks but keeps each
    file in one task; turn it off for large files without them."""
    df = (spark.read.schema(schema).options(**READ_OPTIONS)
          .option("multiLine", "true" if multi_line else "false").csv(path))
    return df.withColumns({c: F.when(F.col(c).rlike(_LIKE_MARKER), F.expr(f"substring(`{c}`, 2)")).otherwise(F.col(c))
                           for c, kind in df.dtypes if kind == "string"})


def load_csv(spark: SparkSession, path: str, table: str, multi_line: bool = True) -> DataFrame:
    """One of the nine tables from CSV under its declared schema."""
    return read_csv(spark, path, TABLES[table].struct(), multi_line)

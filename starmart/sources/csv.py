"""CSV scans for the raw marketplace files.

Files are UTF-8 with a header row, ``,`` separators and ``"`` quoting, where a
doubled quote stands for one quote inside a value. Every field is read as text
and trimmed afterwards, because the reader's own whitespace options do not
trim inside quotes and leave tabs in place. Malformed records fail the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.text import clean_text
from starmart.sources.tables import INPUT_ORDER


def _text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def _reader(spark: SparkSession, columns: Sequence[str], multiline: bool):
    return (
        spark.read.schema(_text_schema(columns))
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        # Compare the header with the layout, and count the fields of every record.
        .option("enforceSchema", False)
        .option("columnPruning", False)
        .option("multiLine", multiline)
    )


def read_raw_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read files with every field as text, trimmed, empty as NULL."""
    df = _reader(spark, columns, multiline=False).csv(path)
    return df.select(*[clean_text(c).alias(c) for c in columns])


def read_multiline_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Like :func:`read_raw_csv` for files whose quoted values span lines.

    A multi-line file cannot be split, so each file is read by one task; many
    files still read in parallel.
    """
    df = _reader(spark, columns, multiline=True).csv(path)
    return df.select(*[clean_text(c).alias(c) for c in columns])


def read_typed_csv(
    spark: SparkSession, path: str, schema: Sequence[tuple[str, str]], keep_order: bool = False
) -> DataFrame:
    """Read text fields, trim them, then cast each to its declared type.

    The casts are ANSI casts, so a value that does not parse fails the job.
    With ``keep_order`` the input position (file name, then a position that
    grows along each file) is kept in the ``_input_order`` column.
    """
    columns = [c for c, _ in schema]
    df = _reader(spark, columns, multiline=False).csv(path)
    typed = [clean_text(c).cast(t).alias(c) for c, t in schema]
    if keep_order:
        order = F.struct(
            F.col("_metadata.file_name").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        )
        return df.select(*typed, order.alias(INPUT_ORDER))
    return df.select(*typed)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write with the same dialect the readers expect: header, ``"`` quoting."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", True)
        .csv(path)
    )

"""The airport code list: a headerless list with one code per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def airport_list(code_lines: DataFrame, column: str = "iata_code") -> DataFrame:
    """The airports table: one row per non-empty line, text exactly as written.

    Case and surrounding spaces are kept and duplicates stay; only NULL and
    empty lines are skipped.
    """
    code = F.col(column)
    return code_lines.filter(code.isNotNull() & (code != "")).select(code.alias("IATA_code"))


def read_code_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless text file of codes as ``(line_no, iata_code)``.

    Lines are numbered from 1 in file order (file name, then position in the
    file), with the distributed gap-free numbering.
    """
    from tarmac.operators.ids import dense_ids

    lines = spark.read.text(path).select(
        F.col("value").alias("iata_code"),
        F.col("_metadata.file_path").alias("__file"),
        F.monotonically_increasing_id().alias("__pos"),
    )
    numbered = dense_ids(lines, ["__file", "__pos"], "line_no", start=1)
    return numbered.select("line_no", "iata_code")

"""Input tables of a corpus and working tables in the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.catalog import shared_base
from tarmac.sources.datasets import read_table

DOCUMENTS = "documents"
PAGES = "pages"
BENCHMARK = "benchmark"
LABELS = "labels"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DOCUMENTS)


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAGES)


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BENCHMARK)


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LABELS)


def working_path(spark: SparkSession, name: str) -> str:
    """A new folder that the driver and all executors can reach."""
    return f"{shared_base(spark)}/tarmac-work/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a working table and read it back, so that later stages never recompute it."""
    spark = df.sparkSession
    path = working_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def buckets(spark: SparkSession, per_partition: int = 1) -> int:
    """How many groups to deal work into: it follows the session's shuffle partitions."""
    return per_partition * int(spark.conf.get("spark.sql.shuffle.partitions"))


def tokenizer_dir() -> str:
    """The folder of tokenizer vocabularies named by the environment."""
    return os.environ["TOKENIZER_DIR"]


def utf8(text) -> F.Column:
    """A text column with null read as the empty text."""
    return F.coalesce(text, F.lit(""))


def aliased(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with neutral column names, which clash with none that an operator adds; and the new name of each."""
    names = {name: f"c{k}" for k, name in enumerate(df.columns)}
    return df.toDF(*names.values()), names


def restored(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Only the columns of the table given to ``aliased``, under their own names."""
    return df.select(*[F.col(new).alias(name) for name, new in names.items()])

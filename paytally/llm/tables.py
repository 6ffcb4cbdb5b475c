"""Read the corpus tables (``documents``, ``labels`` and ``conversations``), stored as Parquet under one root path."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")

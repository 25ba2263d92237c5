"""Reading the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow.schemas import REGION_SEED_SCHEMA, TARGET_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_sale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales target as earlier loads left it, read under the declared schema."""
    return spark.read.schema(TARGET_SCHEMA).parquet(table_path(data_dir, "sale_history"))


def load_region_seed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The postcode-to-region lookup with postcodes kept as text.

    CSV seeds are read with an explicit schema so a postcode such as '0800'
    keeps its leading zero.
    """
    reader = spark.read.schema(REGION_SEED_SCHEMA)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.parquet(path)

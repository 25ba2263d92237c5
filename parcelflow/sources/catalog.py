"""Named tables of the catalog whose contents are replaced without deleting files.

New rows are written to a folder of their own first; then the table, or just the
partitions that were written, are pointed there.  Readers see the old rows or the
new ones, a write that stops half-way is never read, and superseded folders stay
for a retention job.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# The number of a write's folder for unfinished files.
_ATTEMPT = "mapreduce.job.application.attempt.id"


@contextmanager
def own_attempt(spark: SparkSession) -> Iterator[None]:
    """Appends made inside publish only their own files.

    Otherwise all writes to a table use the same folder for unfinished files, and
    an append also publishes what an earlier one left there when it was stopped.
    """
    before = spark.conf.get(_ATTEMPT, None)
    spark.conf.set(_ATTEMPT, str(uuid.uuid4().int % 2**31))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_ATTEMPT)
        else:
            spark.conf.set(_ATTEMPT, before)


def create_database(spark: SparkSession, table: str, location: str | None = None) -> None:
    """Create the database of ``table`` when missing, by default in the warehouse folder."""
    database = table.rpartition(".")[0]
    if database:
        at = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{at}")


def create_table(spark: SparkSession, name: str, schema: T.StructType, partition: str | None = None) -> None:
    """Create an empty table when missing; one that exists is left as it is."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    by = f" PARTITIONED BY (`{partition}`)" if partition else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet{by}")


def table_location(spark: SparkSession, name: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first().data_type


def point_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Let the unpartitioned table ``name`` hold the rows of the Parquet folder ``path``."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    return spark.table(name)


def replace_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Store ``df`` in a new folder below ``location`` and make it the contents of table ``name``."""
    path = f"{location.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return point_table(df.sparkSession, name, path)


def replace_partitions(df: DataFrame, name: str) -> list[tuple]:
    """Replace the partitions of table ``name`` that ``df`` has rows for; the others stay untouched.

    The table is partitioned by its last column, and ``df`` has the table's
    columns.  Returns (value, rows) of each partition written.  Tasks write a file
    for each partition they hold rows of, so a large one isn't sent through one
    task.
    """
    spark = df.sparkSession
    column = spark.table(name).columns[-1]
    path = f"{table_location(spark, name)}/v-{uuid.uuid4().hex[:12]}"
    df.select(*spark.table(name).columns).write.partitionBy(column).parquet(path)
    known = {r.partition for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    written = spark.read.schema(df.schema).parquet(path).groupBy(column).agg(F.count(F.lit(1))).collect()
    for value, _ in written:
        folder = f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
        spec = f"{column} = " + ("null" if value is None else f"'{value}'" if isinstance(value, str) else str(value))
        change = f"PARTITION ({spec}) SET LOCATION" if folder in known else f"ADD PARTITION ({spec}) LOCATION"
        spark.sql(f"ALTER TABLE {name} {change} '{path}/{folder}'")
    spark.catalog.refreshTable(name)
    return [tuple(r) for r in written]

"""Keeping a stored staged-sales table current without rebuilding it.

The table is partitioned by contract year.  An upsert stages just the sales that
new rows touch and rewrites the years in which one of them changed, which for
a weekly load are the latest few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators.joins import lookup_join
from parcelflow.operators.staging import classify, latest_sales, standard_columns
from parcelflow.schemas import SALE_KEYS
from parcelflow.sources.catalog import create_database, create_table, replace_partitions
from parcelflow.workspace import cut_lineage


def sale_key() -> Column:
    """Stable text key of the raw sale identity (NULL and '' kept apart)."""
    return F.sha2(F.to_json(F.struct(*SALE_KEYS)), 256)


def _stage_with_key(target_rows: DataFrame) -> DataFrame:
    """Staged rows with the raw sale key of each kept version and the year it is stored under."""
    latest = latest_sales(target_rows).withColumn("sale_key", sale_key())
    return classify(latest).select(*standard_columns(), "property_type", "property_type_flag", "sale_key",
                                   F.year("contract_date").alias("contract_year"))


def write_staged_table(target_rows: DataFrame, table: str, location: str | None = None) -> DataFrame:
    """Stage the whole target into ``table``, created when missing, its database at ``location``."""
    spark, staged = target_rows.sparkSession, _stage_with_key(target_rows)
    create_database(spark, table, location)
    create_table(spark, table, staged.schema, "contract_year")
    replace_partitions(staged, table)
    return spark.table(table)


def upsert_staged(spark: SparkSession, table: str, target_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Apply newly loaded target rows to the stored staged table.

    ``target_rows`` is the target after the new rows were appended.  The sales
    that the new rows touch are picked out of the target where it is read.  Only
    years with a sale that differs from what is stored are written, so applying
    the same rows again writes nothing.
    """
    touched = cut_lineage(new_rows.select(*SALE_KEYS).distinct())
    wanted = touched.toDF(*[f"touched_{c}" for c in SALE_KEYS])
    same = [target_rows[c].eqNullSafe(wanted[f"touched_{c}"]) for c in SALE_KEYS]
    restaged = _stage_with_key(lookup_join(target_rows, wanted, same, "left_semi"))
    years = [r[0] for r in touched.select(F.year("contract_date")).distinct().collect()]
    year = F.col("contract_year")
    in_years = year.isin([y for y in years if y is not None]) | (year.isNull() & F.lit(None in years))
    stored = spark.table(table).where(in_years)
    before = lookup_join(stored, touched.select(sale_key().alias("sale_key")), "sale_key", "left_semi")
    changed = cut_lineage(restaged.select(stored.columns).subtract(before.select(stored.columns)))
    rewritten = lookup_join(stored, changed.select(year.alias("changed_year")).distinct(),
                            year.eqNullSafe(F.col("changed_year")), "left_semi")
    kept = lookup_join(rewritten, changed.select("sale_key"), "sale_key", "left_anti")
    if not changed.isEmpty():
        replace_partitions(kept.select(stored.columns).union(changed), table)
    return spark.table(table)

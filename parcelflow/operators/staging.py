"""Staging: deduplicate re-issued and corrected records, standardise, classify.

Both deduplication steps are aggregations rather than windows: Spark combines
rows map-side before the shuffle, so a key holding a large share of all rows
(a hot council, a blank identifier) collapses early instead of landing whole
on one task.  Done one after the other they share one shuffle, of the plain rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.classify import property_type, property_type_flag
from parcelflow.functions.text import clean_text, upper_strip
from parcelflow.schemas import EXACT_KEYS, SALE_KEYS, STAGED_COLUMNS, TARGET_COLUMNS

_TS = "processed_datetime"


def dedup_exact(target: DataFrame) -> DataFrame:
    """Collapse exact re-issues.

    Groups by the eight raw key values (NULL equals NULL).  Keeps the latest
    processing time and, for every other column, its value from the newest row
    where it is not NULL (NULL times rank last, ties to the greater value).
    """
    others = [c for c in TARGET_COLUMNS if c not in EXACT_KEYS and c != _TS]
    aggs = [F.max(_TS).alias(_TS)]
    for c in others:
        newest = F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(_TS).alias("t"),
                                                              F.col(c).alias("v"))))
        aggs.append(newest.getField("v").alias(c))
    return target.groupBy(*EXACT_KEYS).agg(*aggs).select(*TARGET_COLUMNS)


def dedup_latest(exact: DataFrame) -> DataFrame:
    """Keep the newest version of each sale.

    Per raw sale key, the row with the latest processing time wins, then the
    higher price, then the greater street name (NULLs last in each).  Written
    as ``max`` over a struct whose leading fields are the ordering, which Spark
    computes as a partial aggregate.
    """
    rest = [c for c in TARGET_COLUMNS if c not in SALE_KEYS]
    order = F.struct(F.col(_TS).alias("o1"), F.col("sale_price").alias("o2"),
                     F.col("street_name").alias("o3"),
                     *[F.col(c).alias(f"v_{c}") for c in rest])
    best = exact.groupBy(*SALE_KEYS).agg(F.max(order).alias("best"))
    return best.select(*[F.col(c) if c in SALE_KEYS else F.col(f"best.v_{c}").alias(c)
                         for c in TARGET_COLUMNS])


def latest_sales(target: DataFrame) -> DataFrame:
    """``dedup_exact``, then ``dedup_latest``.

    Rows are dealt out by sale key first, which suits both steps: re-issues of a
    record share its sale key.  That moves every row once, while each step alone
    would move its aggregates, which are several times as large.  A sale issued
    very often is read by one task, which holds one row of it at a time.
    """
    return dedup_latest(dedup_exact(target.repartition(*SALE_KEYS)))


def standard_columns() -> list:
    """The eighteen staged columns computed from raw target columns."""
    return [
        F.col("unique_row_id"), F.col("lga_code"), F.col("property_id"),
        F.col("processed_datetime"),
        F.col("contract_date").cast("date").alias("contract_date"),
        F.col("settlement_date").cast("date").alias("settlement_date"),
        clean_text(F.col("building_name")).alias("building_name"),
        clean_text(F.col("section_no")).alias("unit_number"),
        clean_text(F.col("street_no")).alias("street_number"),
        upper_strip(F.col("street_name")).alias("street_name"),
        upper_strip(F.col("locality")).alias("suburb"),
        F.col("postcode"), F.col("land_area_sqm"),
        upper_strip(F.col("area_type")).alias("area_type"),
        upper_strip(F.col("zoning")).alias("zoning"),
        F.col("sale_price"),
        upper_strip(F.col("property_category")).alias("property_category"),
        upper_strip(F.col("property_description")).alias("property_description"),
    ]


def standardize_sales(df: DataFrame) -> DataFrame:
    """Cast, trim, upper-case and rename target columns into the staged layout, row for row."""
    return df.select(*standard_columns())


def classify(df: DataFrame) -> DataFrame:
    """Add property_type and property_type_flag from raw section, street number, category."""
    s, n, c = F.col("section_no"), F.col("street_no"), F.col("property_category")
    return df.withColumn("property_type", property_type(s, n, c)) \
             .withColumn("property_type_flag", property_type_flag(s, n, c))


def stage_sales(target: DataFrame) -> DataFrame:
    """Staged sales: dedup_exact, dedup_latest, then one standardising projection.

    Classification reads the raw section, street number and category, so it is
    computed before the renaming projection.  Deduplication compares raw
    values: 'Sampleton' and 'SAMPLETON' stay separate sales.
    """
    classified = classify(latest_sales(target))
    out = classified.select(*standard_columns(), "property_type", "property_type_flag")
    assert out.columns == STAGED_COLUMNS
    return out


__all__ = ["dedup_exact", "dedup_latest", "latest_sales", "standardize_sales", "classify", "stage_sales"]

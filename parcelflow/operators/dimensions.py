"""Dimensions: calendar, region, location, council, property and the fact table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.functions.keys import surrogate_key
from parcelflow.operators.joins import lookup_join
from parcelflow.operators.sequences import lag_within, number_within

# The two in-state capital-city regions a postcode may be assigned to.
IN_STATE_REGIONS = ["Greater Sydney", "Rest of NSW"]
IN_STATE_CODES = ["1GSYD", "1RNSW"]
# Calendar span: from the first day up to, but excluding, the end day.
CALENDAR_START = _dt.date(1990, 1, 1)
CALENDAR_END = _dt.date(2030, 12, 31)


def date_spine(spark: SparkSession, start: _dt.date = CALENDAR_START,
               end: _dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` up to ``end`` (end excluded)."""
    n_days = (end - start).days
    return (spark.range(0, n_days, numPartitions=1)
            .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")))


def dim_dates(spine: DataFrame) -> DataFrame:
    """Calendar attributes per day.

    ``iso_week`` is the ISO week-year and week; ``year_week_id`` uses
    Sunday-start weeks numbered 0-53 within the calendar year.
    """
    d = F.col("date_day")
    sunday_week = F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7)
    return spine.select(
        F.date_format(d, "yyyyMMdd").cast("bigint").alias("date_id"),
        d.alias("full_date"),
        F.year(d).cast("bigint").alias("year"),
        F.quarter(d).cast("bigint").alias("quarter"),
        F.month(d).cast("bigint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).cast("bigint").alias("day"),
        F.dayofweek(d).cast("bigint").alias("day_of_week_num"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.format_string("%d-W%02d", F.extract(F.lit("YEAROFWEEK"), d),
                        F.weekofyear(d)).alias("iso_week"),
        (F.year(d) * 100 + sunday_week).cast("bigint").alias("year_week_id"),
    )


def build_dim_dates(spark: SparkSession) -> DataFrame:
    return dim_dates(date_spine(spark))


def dominant_region(seed: DataFrame) -> DataFrame:
    """Each postcode's main in-state region.

    In-state rows are kept first, so a postcode mostly out of state still gets
    its best in-state region; then the highest ratio wins (NULL lowest), ties
    to the smaller region code.  The lookup does not grow with the sales.
    """
    w = Window.partitionBy("postcode").orderBy(F.col("ratio_from_to").desc_nulls_last(),
                                               F.col("gccsa_code_2021").asc_nulls_last())
    return (seed.where(F.col("gccsa_name_2021").isin(IN_STATE_REGIONS))
            .withColumn("_rn", F.row_number().over(w))
            .where("_rn = 1")
            .select("postcode", F.col("gccsa_code_2021").alias("gccsa_code"),
                    F.col("gccsa_name_2021").alias("gccsa_name"), "ratio_from_to"))


def distinct_locations(staged: DataFrame) -> DataFrame:
    """Distinct (postcode, suburb, lga_code) with postcode and suburb present."""
    return (staged.where(F.col("postcode").isNotNull() & F.col("suburb").isNotNull())
            .select("postcode", "suburb", "lga_code").distinct())


def location_key(df: DataFrame) -> DataFrame:
    """Add ``location_id`` derived from postcode, suburb and council code."""
    return df.withColumn("location_id", surrogate_key(F.col("postcode"), F.col("suburb"),
                                                      F.col("lga_code")))


def dim_location(staged: DataFrame, seed: DataFrame) -> DataFrame:
    """Locations with their dominant in-state region; unmapped postcodes keep NULL."""
    regions = dominant_region(seed).select("postcode", "gccsa_code", "gccsa_name")
    locs = lookup_join(distinct_locations(staged), regions, "postcode", "left")
    return location_key(locs).select("location_id", "postcode", "suburb", "lga_code",
                                     "gccsa_code", "gccsa_name")


def with_region(staged: DataFrame, seed: DataFrame) -> DataFrame:
    """Add ``gccsa_name`` of the postcode's dominant region (NULL when none)."""
    regions = dominant_region(seed).select("postcode", "gccsa_name")
    return lookup_join(staged, regions, "postcode", "left")


def fact_sales(staged: DataFrame) -> DataFrame:
    """One row per staged sale with keys to the date, location and property."""
    has_loc = F.col("postcode").isNotNull() & F.col("suburb").isNotNull()
    return staged.select(
        "unique_row_id", "property_id", "lga_code",
        F.date_format("contract_date", "yyyyMMdd").cast("bigint").alias("date_id"),
        "processed_datetime", "contract_date", "settlement_date", "sale_price",
        "land_area_sqm",
        F.when(has_loc, surrogate_key(F.col("postcode"), F.col("suburb"), F.col("lga_code")))
        .alias("location_id"),
        "property_type", "property_type_flag")


_PROPERTY_ATTRS = ["building_name", "unit_number", "street_number", "street_name", "suburb",
                   "postcode", "zoning", "property_category", "property_description",
                   "area_type", "land_area_sqm", "property_type"]


def dim_property(staged: DataFrame) -> DataFrame:
    """Latest attributes per non-blank property identifier.

    Latest processing time wins (NULL last), then later contract date, greater
    unit number, greater row id; complete ties go to the greater attributes.  ``max`` over an ordering struct is a partial
    aggregate, so a property with very many rows is combined map-side.
    """
    best = F.max(F.struct(F.col("processed_datetime").alias("o1"),
                          F.col("contract_date").alias("o2"),
                          F.col("unit_number").alias("o3"),
                          F.col("unique_row_id").alias("o4"),
                          *[F.col(c).alias(f"v_{c}") for c in _PROPERTY_ATTRS]))
    return (staged.where(F.col("property_id").isNotNull() & (F.col("property_id") != ""))
            .groupBy("property_id").agg(best.alias("b"))
            .select("property_id", *[F.col(f"b.v_{c}").alias(c) for c in _PROPERTY_ATTRS]))


def dim_lga(staged: DataFrame, names: DataFrame) -> DataFrame:
    """Each council code seen in staged sales with its supplied name (NULL when none)."""
    codes = staged.where(F.col("lga_code").isNotNull()).select("lga_code").distinct()
    named = names.groupBy("lga_code").agg(F.min("lga_name").alias("lga_name"))
    return lookup_join(codes, named, "lga_code", "left").select("lga_code", "lga_name")


_TRACKED = ["unit_number", "street_number", "street_name", "suburb", "postcode", "zoning",
            "property_category", "land_area_sqm", "area_type"]


def property_attribute_history(staged: DataFrame) -> DataFrame:
    """Versioned attribute rows with validity periods per property identifier.

    A new version starts at a property's first row and wherever a tracked
    value differs from the previous row (NULL equals NULL).  Rows of one
    property are ordered by processing time, then row id (tracked values break
    any remaining tie, so versions are stable).  Previous and next rows and the
    version numbers come from ``sequences``, which split a very large
    property history across tasks instead of windowing it in one.
    """
    rows = (staged.where(F.col("property_id").isNotNull() & (F.col("property_id") != "")
                         & F.col("processed_datetime").isNotNull())
            .select("property_id", "unique_row_id",
                    F.col("processed_datetime").alias("valid_from"),
                    F.struct(*[F.col(c) for c in _TRACKED]).alias("_tracked")))
    tracked = [F.col("_tracked").getField(c) for c in _TRACKED]
    ties = [c.asc_nulls_first() for c in tracked]
    order = [F.col("valid_from").asc(), F.col("unique_row_id").asc(), *ties]
    lagged = lag_within(rows, ["property_id"], order, ["_tracked"])
    starts = lagged.where(~F.col("has_prev") | ~F.col("_tracked").eqNullSafe(
        F.col("prev__tracked"))).drop("has_prev", "prev__tracked")
    reverse = [F.col("valid_from").desc(), F.col("unique_row_id").desc(),
               *[c.desc_nulls_last() for c in tracked]]
    with_next = lag_within(starts, ["property_id"], reverse, ["valid_from"])
    numbered = number_within(with_next, ["property_id"], order, "version")
    return numbered.select("property_id", "version", "_tracked.*", "valid_from",
                           F.col("prev_valid_from").alias("valid_to"))

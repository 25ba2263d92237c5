"""What a property is worth: comparable sales as evidence, and price estimates learnt from past sales."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.operators.joins import lookup_join
from parcelflow.operators.stats import group_price_stats
from parcelflow.workspace import cut_lineage


def comparable_sales(staged: DataFrame, k: int = 5, max_days: int = 365) -> DataFrame:
    """For every sale, the ``k`` latest earlier sales of its suburb and property type.

    Sales of one day share their comparables, and only the first ``k`` sales of
    a day can be among them.  So each day is cut to ``k`` sales before the
    shuffle, and looks back over at most ``k`` earlier days with sales.
    """
    group = ["suburb", "property_type"]
    sales = (staged.where(F.col("suburb").isNotNull() & F.col("contract_date").isNotNull()
                          & F.col("sale_price").isNotNull())
             .select("unique_row_id", *group, "contract_date", "sale_price"))
    of_day = Window.partitionBy(*group, "contract_date").orderBy("unique_row_id", "sale_price")
    one = F.struct("place", F.col("contract_date").alias("date"), F.col("unique_row_id").alias("id"),
                   F.col("sale_price").alias("price"))
    days = (sales.withColumn("place", F.row_number().over(of_day)).where(F.col("place") <= k)
            .groupBy(*group, "contract_date").agg(F.array_sort(F.collect_list(one)).alias("first")))
    earlier = Window.partitionBy(*group).orderBy(F.col("contract_date").desc()).rowsBetween(1, k)
    recent = F.filter(F.flatten(F.collect_list("first").over(earlier)),
                      lambda s: F.date_diff(F.col("contract_date"), s.date) <= max_days)
    evidence = cut_lineage(days.select(*group, "contract_date", recent.alias("found"))
                           .where(F.size("found") > 0)
                           .select(*group, "contract_date", F.slice("found", 1, k).alias("found")))
    return (lookup_join(sales, evidence, [*group, "contract_date"], "inner")
            .select("unique_row_id", *group, "contract_date", "sale_price",
                    F.posexplode("found").alias("at", "c"))
            .select("unique_row_id", *group, "contract_date", "sale_price",
                    (F.col("at") + 1).alias("comparable_rank"), F.col("c.id").alias("comparable_row_id"),
                    F.col("c.date").alias("comparable_date"), F.col("c.price").alias("comparable_price")))


def _price_trend(past: DataFrame, when: Column) -> Column:
    """Log price of a typical sale at ``when`` (years): a curve through the yearly median prices."""
    years = group_price_stats(past.withColumn("year", F.floor("years")), ["year"]).toPandas()
    if years.empty:
        return F.lit(0.0)
    curve = np.polyfit(years["year"] + 0.5, np.log(years["median_price"]), min(2, len(years) - 1),
                       w=np.sqrt(years["sales"]))
    total = F.lit(0.0)
    for factor in curve:
        total = total * when + F.lit(float(factor))
    return total


# What sets a sale apart from the trend, from coarse to fine, and how many
# sales it takes before a group's own prices count as much as the coarser ones.
_LEVELS = [(["property_type"], 5), (["lga_code"], 20), (["postcode"], 10), (["suburb"], 5),
           (["suburb", "property_type"], 5), (["property", "unit_number"], 0.3)]
# Largest log distance from the estimate so far that a single sale can argue for.
_REACH = 1.5


def estimate_sale_prices(staged: DataFrame, learn_before: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Price estimates for the sales contracted from ``learn_before`` on, learnt from those before.

    An estimate is the price trend times a factor for the type, the council,
    postcode and suburb, and the property's own earlier sales.  Each factor is
    the mean of what the coarser ones leave unexplained, drawn towards 1 where
    sales are few.  Attributes that are NULL or new add nothing.
    """
    own = F.when(F.trim("property_id") != "", F.concat(F.lit("id "), "property_id"))
    # A sale without an identifier is a property of its own, so such sales do not pile up on one key.
    sales = (staged.where(F.col("contract_date").isNotNull() & (F.col("sale_price") > 0))
             .select("unique_row_id", "contract_date", "sale_price", "property_type", "lga_code", "postcode",
                     "suburb", F.coalesce("unit_number", F.lit("")).alias("unit_number"),
                     F.coalesce(own, F.concat(F.lit("row "), "unique_row_id")).alias("property"),
                     (F.date_diff("contract_date", F.lit(learn_before)) / 365.25).alias("years")))
    is_past = F.col("contract_date") < F.lit(learn_before)
    estimated = sales.withColumn("estimate", _price_trend(sales.where(is_past), F.col("years")))
    for keys, weight in _LEVELS:
        missed = F.log("sale_price") - F.col("estimate")
        missed = F.greatest(F.least(missed, F.lit(_REACH)), F.lit(-_REACH))
        effects = cut_lineage(estimated.where(is_past).groupBy(*keys).agg(
            (F.sum(missed) / (F.count(F.lit(1)) + weight)).alias("effect")))
        estimated = lookup_join(estimated, effects, keys).withColumn(
            "estimate", F.col("estimate") + F.coalesce("effect", F.lit(0.0))).drop("effect")
    # Prices between a cent and 10^12 keep the estimate finite however far the trend reaches.
    price = F.exp(F.greatest(F.least("estimate", F.lit(27.6)), F.lit(-4.6)))
    return estimated.where(~is_past).select("unique_row_id", "contract_date", "sale_price",
                                            price.alias("estimated_price"))

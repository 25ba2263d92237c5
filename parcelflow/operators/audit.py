"""Reports on how sale records arrive: later price changes and sales still to be reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.operators.stats import growth_pct
from parcelflow.schemas import SALE_KEYS
from parcelflow.workspace import cut_lineage

_TS = "processed_datetime"
_COMPLETENESS_SCHEMA = T.StructType([
    T.StructField("contract_month", T.DateType()), T.StructField("reported", T.LongType()),
    T.StructField("expected", T.DoubleType()), T.StructField("completeness_pct", T.DoubleType())])


def sale_corrections(target: DataFrame) -> DataFrame:
    """Sales issued with two or more different prices, with their first and last price.

    Rows without a price are ignored; a missing processing time counts as the
    earliest.  Equal times go to the lower price for the first and to the
    higher one for the last, as staging decides.  Rows are first reduced to one
    per sale and price, so repeats of one sale never meet in a single task.
    """
    issued = F.struct(F.col(_TS), F.col("sale_price"))
    per_price = (target.where(F.col("sale_price").isNotNull()).groupBy(*SALE_KEYS, "sale_price")
                 .agg(F.min(issued).alias("first"), F.max(issued).alias("last")))
    found = per_price.groupBy(*SALE_KEYS).agg(
        F.count(F.lit(1)).alias("prices"), F.min("first").alias("first"), F.max("last").alias("last"))
    first, last = F.col("first.sale_price"), F.col("last.sale_price")
    return found.where("prices > 1").select(
        *SALE_KEYS, "prices", first.alias("first_price"), last.alias("last_price"),
        growth_pct(last, first).alias("change_pct"))


def _month(when: Column) -> Column:
    """Months since year 0."""
    return F.year(when) * 12 + F.month(when) - 1


def volume_completeness(target: DataFrame) -> DataFrame:
    """Sales reported so far per contract month, and how many to expect once all have arrived.

    Past months show by which factor a month's sales grow at each age.  A
    recent month is projected with the factors of the ages it has yet to reach.
    Months are few, so the windows run over the calendar and never over sales.
    """
    spark = target.sparkSession
    sales = (target.where(F.col("contract_date").isNotNull()).groupBy(*SALE_KEYS)
             .agg(F.min(_TS).alias("arrived"))
             .select(_month(F.col("contract_date")).alias("month"), _month(F.col("arrived")).alias("arrival")))
    counts = cut_lineage(sales.where("arrival >= month").groupBy("month", "arrival")
                         .agg(F.count(F.lit(1)).alias("n")))
    latest, oldest = counts.agg(F.max("arrival"), F.max(F.col("arrival") - F.col("month"))).first()
    if latest is None:
        return spark.createDataFrame([], _COMPLETENESS_SCHEMA)
    until_now = F.lit(latest) - F.col("month")
    came = counts.groupBy((F.col("arrival") - F.col("month")).alias("age")).agg(F.sum("n").alias("came"))
    ended = counts.groupBy(until_now.alias("age")).agg(F.sum("n").alias("ended"))
    ages = (spark.range(oldest + 1).select(F.col("id").cast("int").alias("age"))
            .join(came, "age", "left").join(ended, "age", "left").na.fill(0))
    younger = Window.orderBy("age").rowsBetween(Window.unboundedPreceding, -1)
    older = Window.orderBy("age").rowsBetween(1, Window.unboundedFollowing)
    # Sales that had arrived one month earlier, of the months that have reached this age.
    before = F.sum(F.col("came") - F.col("ended")).over(younger)
    growth = ages.select("age", F.when(before > 0, 1 + F.col("came") / before).otherwise(F.lit(1.0)).alias("f"))
    to_come = growth.select("age", F.coalesce(F.product("f").over(older), F.lit(1.0)).alias("factor"))
    months = counts.groupBy("month").agg(F.sum("n").alias("reported")).withColumn("age", until_now)
    expected = F.col("reported") * F.coalesce("factor", F.lit(1.0))
    return months.join(to_come, "age", "left").select(
        F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
        .alias("contract_month"), "reported", expected.alias("expected"),
        (F.col("reported") / expected * 100).alias("completeness_pct"))

"""Market questions over staged sales: prices, growth, volume and mix.

Periods come from ``contract_date``; rows without one are left out of time
series.  A region is the dominant in-state region of the sale's postcode and
an unmapped postcode forms its own NULL group.  Medians are exact (see
``stats.group_price_stats``) unless a function says it approximates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions.classify import UNIT
from parcelflow.operators.dimensions import IN_STATE_REGIONS, dominant_region, with_region
from parcelflow.operators.joins import lookup_join, null_safe_on
from parcelflow.operators.sequences import lag_within
from parcelflow.operators.stats import group_price_stats, growth_pct


def dated_sales(staged: DataFrame) -> DataFrame:
    """Sales with a contract date, with year, quarter and month columns."""
    d = F.col("contract_date")
    return (staged.where(d.isNotNull())
            .withColumn("year", F.year(d)).withColumn("quarter", F.quarter(d))
            .withColumn("month", F.month(d)))


def median_price_trend(staged: DataFrame, seed: DataFrame, period: str = "year",
                       by: tuple[str, ...] = ("property_type", "gccsa_name")) -> DataFrame:
    """Exact median price per period and grouping (default: year, type, region)."""
    periods = ["year"] if period == "year" else ["year", period]
    sales = with_region(dated_sales(staged), seed)
    keys = periods + list(by)
    return group_price_stats(sales, keys).select(*keys, "sales", "priced", "median_price")


def zoning_price_trend(staged: DataFrame) -> DataFrame:
    """Exact median price per year and zoning (NULL zoning its own group)."""
    return group_price_stats(dated_sales(staged), ["year", "zoning"]).select(
        "year", "zoning", "sales", "median_price")


def council_price_trend(staged: DataFrame, names: DataFrame) -> DataFrame:
    """Exact median and mean price per year and council, with the council's name.

    Councils without a supplied name keep a NULL name; a NULL council code is
    its own group.
    """
    st = group_price_stats(dated_sales(staged), ["year", "lga_code"])
    named = names.groupBy("lga_code").agg(F.min("lga_name").alias("lga_name"))
    return lookup_join(st, named, "lga_code", "left").select(
        "year", "lga_code", "lga_name", "sales", "priced", "median_price", "mean_price")


def sales_volume(staged: DataFrame, seed: DataFrame, period: str = "quarter",
                 by: tuple[str, ...] = ("property_type", "gccsa_name")) -> DataFrame:
    """Sale counts per period, type and region; NULL prices count."""
    periods = ["year"] if period == "year" else ["year", period]
    keys = periods + list(by)
    return (with_region(dated_sales(staged), seed).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("sales")))


def seasonal_volume(staged: DataFrame, period: str = "month") -> DataFrame:
    """Counts per calendar month (or quarter) across all years, peaks ranked.

    Equal counts share a rank.  The ranking runs over at most twelve rows.
    """
    counts = dated_sales(staged).groupBy(period).agg(F.count(F.lit(1)).alias("sales"))
    return counts.withColumn("peak_rank",
                             F.rank().over(Window.orderBy(F.col("sales").desc())))


def property_type_mix(staged: DataFrame, seed: DataFrame) -> DataFrame:
    """Count and share of each property type per year and region."""
    counts = (with_region(dated_sales(staged), seed)
              .groupBy("year", "gccsa_name", "property_type")
              .agg(F.count(F.lit(1)).alias("sales")))
    total = F.sum("sales").over(Window.partitionBy("year", "gccsa_name"))
    return counts.withColumn("share", F.col("sales") / total)


def flag_prevalence(staged: DataFrame) -> DataFrame:
    """Count and share of each conflict flag (NULL, no conflict, included)."""
    counts = staged.groupBy("property_type_flag").agg(F.count(F.lit(1)).alias("sales"))
    return counts.withColumn("share", F.col("sales") / F.sum("sales").over(Window.partitionBy()))


def _priced_suburb_sales(staged: DataFrame) -> DataFrame:
    return dated_sales(staged).where(F.col("sale_price").isNotNull()
                                     & F.col("suburb").isNotNull())


def suburb_price_growth(staged: DataFrame) -> DataFrame:
    """Year-on-year change of each suburb's median, and the suburb's median change."""
    med = group_price_stats(_priced_suburb_sales(staged), ["suburb", "year"]).select(
        "suburb", "year", "median_price")
    prev = med.select("suburb", (F.col("year") + 1).alias("year"),
                      F.col("median_price").alias("prev_median"))
    g = med.join(prev, ["suburb", "year"], "left").withColumn(
        "growth_pct", growth_pct(F.col("median_price"), F.col("prev_median")))
    per_suburb = F.percentile(F.col("growth_pct"), 0.5).over(Window.partitionBy("suburb"))
    return g.select("suburb", "year", "median_price", "growth_pct",
                    per_suburb.alias("suburb_median_growth_pct"))


def suburb_regions(staged: DataFrame, seed: DataFrame) -> DataFrame:
    """Region of each suburb: that of its most frequent postcode (ties to the smaller)."""
    counts = (staged.where(F.col("suburb").isNotNull() & F.col("postcode").isNotNull())
              .groupBy("suburb", "postcode").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("suburb").orderBy(F.col("n").desc(), F.col("postcode").asc())
    top = (counts.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
           .select("suburb", "postcode"))
    return lookup_join(top, dominant_region(seed).select("postcode", "gccsa_name"),
                       "postcode", "left").select("suburb", "gccsa_name")


def top_growth_suburbs(staged: DataFrame, seed: DataFrame, start: int = 2001, end: int = 2024,
                       property_type: str = UNIT, k: int = 10) -> DataFrame:
    """Top ``k`` suburbs by growth in median price from ``start`` to ``end`` for one type.

    The limit is the feature: a top-k report.
    """
    sales = (_priced_suburb_sales(staged)
             .where((F.col("property_type") == property_type)
                    & F.col("year").isin(start, end)))
    med = group_price_stats(sales, ["suburb", "year"])
    pivot = med.groupBy("suburb").agg(
        F.max(F.when(F.col("year") == start, F.col("median_price"))).alias("start_median"),
        F.max(F.when(F.col("year") == end, F.col("median_price"))).alias("end_median"))
    g = (pivot.where(F.col("start_median").isNotNull() & F.col("end_median").isNotNull()
                     & (F.col("start_median") > 0))
         .withColumn("growth_pct", (F.col("end_median") - F.col("start_median"))
                     / F.col("start_median") * 100))
    top = g.orderBy(F.col("growth_pct").desc(), F.col("suburb").asc()).limit(k)
    ranked = top.withColumn("growth_rank", F.row_number().over(
        Window.orderBy(F.col("growth_pct").desc(), F.col("suburb").asc())))
    regions = suburb_regions(staged, seed)
    return (ranked.join(regions, "suburb", "left")
            .select("growth_rank", "suburb", "start_median", "end_median", "growth_pct",
                    "gccsa_name"))


def growth_leader_regions(top: DataFrame) -> DataFrame:
    """Where the top-growing suburbs sit: count, best rank and mean growth per region."""
    return top.groupBy("gccsa_name").agg(
        F.count(F.lit(1)).alias("suburbs"), F.min("growth_rank").alias("best_rank"),
        F.avg("growth_pct").alias("mean_growth_pct"))


def region_price_growth(staged: DataFrame, region_col: str = "lga_code", start: int = 2001,
                        end: int = 2024) -> DataFrame:
    """Regions ranked by growth of mean and median price between two years."""
    sales = dated_sales(staged).where(F.col("sale_price").isNotNull()
                                      & F.col(region_col).isNotNull()
                                      & F.col("year").isin(start, end))
    st = group_price_stats(sales, [region_col, "year"])

    def pick(col, yr):
        return F.max(F.when(F.col("year") == yr, F.col(col)))

    p = st.groupBy(region_col).agg(
        pick("mean_price", start).alias("start_mean"), pick("mean_price", end).alias("end_mean"),
        pick("median_price", start).alias("start_median"),
        pick("median_price", end).alias("end_median"),
        F.max(F.when(F.col("year") == start, 1)).alias("_has_s"),
        F.max(F.when(F.col("year") == end, 1)).alias("_has_e"))
    p = p.where(F.col("_has_s").isNotNull() & F.col("_has_e").isNotNull())

    def pct(e, s):
        return F.when(F.col(s) != 0, (F.col(e) - F.col(s)) / F.col(s) * 100)

    p = (p.withColumn("mean_growth_pct", pct("end_mean", "start_mean"))
         .withColumn("median_growth_pct", pct("end_median", "start_median")))
    rank = F.rank().over(Window.orderBy(F.col("median_growth_pct").desc_nulls_last()))
    return p.select(region_col, "start_mean", "end_mean", "start_median", "end_median",
                    "mean_growth_pct", "median_growth_pct", rank.alias("median_rank"))


def sale_pairs(staged: DataFrame) -> DataFrame:
    """Each sale with its predecessor of the same (property_id, unit_number).

    Blank identifiers and sales without date or price are left out; the NULL
    unit is its own value.  Keeps the later sale's keys, dates, price and
    postcode and adds ``prev_contract_date`` and ``prev_price``.  The predecessor comes from
    ``sequences.lag_within``, so even an identifier shared by a very large
    number of sales is split across tasks.
    """
    sales = staged.where(F.col("property_id").isNotNull() & (F.col("property_id") != "")
                         & F.col("contract_date").isNotNull() & F.col("sale_price").isNotNull()).select(
        "unique_row_id", "property_id", "unit_number", "contract_date", "settlement_date",
        "processed_datetime", "sale_price", "postcode")
    order = [F.col("contract_date").asc(), F.col("settlement_date").asc_nulls_last(),
             F.col("processed_datetime").asc_nulls_last(), F.col("sale_price").asc(),
             F.col("unique_row_id").asc()]
    lagged = lag_within(sales, ["property_id", "unit_number"], order,
                        ["contract_date", "sale_price"])
    return (lagged.where("has_prev")
            .withColumnRenamed("prev_sale_price", "prev_price")
            .drop("has_prev"))


def repeat_sale_appreciation(staged: DataFrame) -> DataFrame:
    """Price change between consecutive sales of one (property_id, unit_number)."""
    return sale_pairs(staged).select(
        "property_id", "unit_number", "prev_contract_date", "contract_date", "prev_price",
        "sale_price",
        F.datediff("contract_date", "prev_contract_date").alias("days_between"),
        F.when(F.col("prev_price") != 0, (F.col("sale_price") - F.col("prev_price"))
               / F.col("prev_price") * 100).alias("change_pct"))


def price_outliers(staged: DataFrame, min_sales: int = 5, factor: float = 10.0) -> DataFrame:
    """Sales priced below median/factor or above median*factor of their group.

    Group = (suburb, contract year, property type), groups of at least
    ``min_sales`` sales.  The group medians are one row per group and are
    joined back to the sales.
    """
    keys = ["suburb", "year", "property_type"]
    sales = _priced_suburb_sales(staged)
    med = group_price_stats(sales, keys).where(F.col("sales") >= min_sales).select(
        *keys, F.col("median_price").alias("group_median"))
    j = sales.join(med, keys)
    p, m = F.col("sale_price"), F.col("group_median")
    return (j.where((p < m / factor) | (p > m * factor))
            .select("unique_row_id", "property_id", "suburb", "year", "property_type",
                    "sale_price", "group_median",
                    F.when(m != 0, p / m).alias("ratio")))


def region_market_summary(staged: DataFrame, seed: DataFrame) -> DataFrame:
    """Yearly summary per region: volume, median and mean price, unit share, median growth."""
    sales = with_region(dated_sales(staged), seed).withColumn(
        "_unit", (F.col("property_type") == UNIT).cast("int"))
    st = group_price_stats(sales, ["year", "gccsa_name"])
    units = sales.groupBy("year", "gccsa_name").agg(F.sum("_unit").alias("_units"))
    st = st.join(units, null_safe_on(st, units, ["year", "gccsa_name"])).select(
        st["*"], units["_units"])
    prev = st.select((F.col("year") + 1).alias("p_year"), F.col("gccsa_name").alias("p_name"),
                     F.col("median_price").alias("p_median"))
    j = st.join(prev, (st["year"] == prev["p_year"]) & st["gccsa_name"].eqNullSafe(prev["p_name"]),
                "left")
    return j.select("year", "gccsa_name", "sales", "priced", "median_price", "mean_price",
                    (F.col("_units") / F.col("sales")).alias("unit_share"),
                    growth_pct(F.col("median_price"), F.col("p_median")).alias(
                        "median_growth_pct"))


def metro_regional_growth(staged: DataFrame, seed: DataFrame) -> DataFrame:
    """Yearly median growth of the two in-state regions by property type."""
    sales = with_region(dated_sales(staged), seed).where(
        F.col("gccsa_name").isin(IN_STATE_REGIONS))
    st = group_price_stats(sales, ["year", "gccsa_name", "property_type"]).select(
        "year", "gccsa_name", "property_type", "median_price")
    prev = st.select((F.col("year") + 1).alias("year"), "gccsa_name", "property_type",
                     F.col("median_price").alias("p_median"))
    j = st.join(prev, ["year", "gccsa_name", "property_type"], "left")
    return j.select("year", "gccsa_name", "property_type", "median_price",
                    growth_pct(F.col("median_price"), F.col("p_median")).alias("growth_pct"))


def approx_median_price_trend(staged: DataFrame, seed: DataFrame,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate median per (year, type, region) with mergeable quantile sketches.

    Memory per group is bounded by ``accuracy`` whatever the group size; the
    relative rank error is at most 1/accuracy.  Counts stay exact.
    """
    sales = with_region(dated_sales(staged), seed)
    return sales.groupBy("year", "property_type", "gccsa_name").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count("sale_price").alias("priced"),
        F.percentile_approx(F.col("sale_price"), 0.5, accuracy).cast("double")
        .alias("approx_median"))


def approx_distinct_properties(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (property_id, unit_number) sold per year (HyperLogLog++)."""
    sales = dated_sales(staged).where(F.col("property_id").isNotNull()
                                      & (F.col("property_id") != ""))
    key = F.concat_ws("\u0001", F.col("property_id"),
                      F.coalesce(F.concat(F.lit("u"), F.col("unit_number")), F.lit("-")))
    return sales.groupBy("year").agg(
        F.count(F.lit(1)).alias("sales"),
        F.approx_count_distinct(key, rsd).alias("approx_properties"))

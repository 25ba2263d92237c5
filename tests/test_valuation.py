"""Price estimates, named tables and the published star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from parcelflow.operators.staging import stage_sales
from parcelflow.operators.valuation import estimate_sale_prices
from parcelflow.plans import jobs
from parcelflow.schemas import TARGET_COLUMNS
from parcelflow.sources.catalog import replace_table
from parcelflow.sources.tables import read_sale_history
from parcelflow.workspace import new_run_dir
from tests.compare import assert_same_rows, rows_of


def test_estimates_beat_last_years_median(spark, small_dir):
    staged = stage_sales(read_sale_history(spark, small_dir)).where("contract_date is not null and sale_price > 0")
    sales = staged.select("unique_row_id", "property_type", "contract_date", "sale_price").toPandas()
    day = sales["contract_date"]
    last = sales[(day >= dt.date(2019, 1, 1)) & (day < dt.date(2020, 1, 1))]
    later = sales[day >= dt.date(2020, 1, 1)]
    plain = later["property_type"].map(last.groupby("property_type")["sale_price"].median()).fillna(
        last["sale_price"].median())
    got = estimate_sale_prices(staged).toPandas()
    assert sorted(got["unique_row_id"]) == sorted(later["unique_row_id"])
    assert (got["estimated_price"] > 0).all() and got["estimated_price"].max() < float("inf")
    error = ((got["estimated_price"] - got["sale_price"]).abs() / got["sale_price"]).median()
    assert error <= 0.6 * ((plain - later["sale_price"]).abs() / later["sale_price"]).median()


def test_later_prices_change_no_estimate(spark, odd_dir):
    staged = stage_sales(read_sale_history(spark, odd_dir))
    later = F.col("contract_date") >= F.lit(dt.date(2020, 1, 1))
    other = staged.withColumn("sale_price", F.when(later & (F.col("sale_price") > 0), F.lit(7))
                              .otherwise(F.col("sale_price")))
    columns = ["unique_row_id", "contract_date", "estimated_price"]
    assert_same_rows(rows_of(estimate_sale_prices(staged), columns), rows_of(estimate_sale_prices(other), columns))


def test_estimates_without_past_sales(spark, small_dir):
    staged = stage_sales(read_sale_history(spark, small_dir))
    later = staged.where("contract_date >= '2021-01-01'")
    assert estimate_sale_prices(later).where("estimated_price > 0").count() == later.where("sale_price > 0").count()
    assert estimate_sale_prices(staged.limit(0)).count() == 0


def test_replaced_table_is_read_by_name_in_another_session(spark):
    folder = new_run_dir(spark, "test-named")
    replace_table(spark.range(3), "replaced_twice", folder)
    replace_table(spark.range(5), "replaced_twice", folder)
    assert spark.newSession().table("replaced_twice").count() == 5


def test_published_star_schema(spark, small_dir):
    report = {r.table_name: r for r in jobs.publish_star_schema(spark, small_dir).collect()}
    assert len(report) == 7
    later = spark.newSession()
    assert all(later.table(name).count() == r.row_count for name, r in report.items())
    facts = later.table("fact_sales")
    assert facts.count() == stage_sales(later.table("sales_target")).count()
    for table, key in [("dim_location", "location_id"), ("dim_property", "property_id"), ("dim_lga", "lga_code")]:
        known = {r[0] for r in later.table(table).select(key).collect()}
        keys = [r[0] for r in facts.select(key).collect()]
        assert report[table].blank_keys == sum(k in (None, "") for k in keys)
        assert report[table].unmatched_keys == sum(k not in (None, "") and k not in known for k in keys)
    assert report["sales_target"].blank_keys is None

"""Staging against its reference SQL, plus hand-built cases of re-issues and corrections."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from parcelflow.operators import staging as S
from parcelflow.schemas import STAGED_COLUMNS, TARGET_SCHEMA
from parcelflow.sources.tables import read_sale_history
from parcelflow.operators.reference_sql import composed
from tests.compare import assert_same_rows, duck, duck_rows, rows_of
from parcelflow.schemas import TARGET_COLUMNS


def staged_sql() -> str:
    return composed("staged_sales")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_dedup_steps_match_sql(spark, data_root, which):
    d = os.path.join(data_root, which)
    h = read_sale_history(spark, d)
    con = duck(d)
    assert_same_rows(rows_of(S.dedup_exact(h), TARGET_COLUMNS),
                     duck_rows(con, composed("dedup_exact")))
    assert_same_rows(rows_of(S.dedup_latest(S.dedup_exact(h)), TARGET_COLUMNS),
                     duck_rows(con, composed("dedup_latest")))


def test_case_variants_stay_separate(spark):
    # Made-up issues of one sale whose suburb differs only in case.
    c = dt.datetime(2020, 1, 1)
    rows = [_row(unique_row_id="x", property_id="7", locality=loc, contract_date=c,
                 processed_datetime=dt.datetime(2020, 2, 1, 0, i), sale_price=1)
            for i, loc in enumerate(["Sampleton", "SAMPLETON"])]
    staged = S.stage_sales(spark.createDataFrame(rows, TARGET_SCHEMA)).collect()
    assert [r.suburb for r in staged] == ["SAMPLETON", "SAMPLETON"]


def _row(**kw):
    base = {f.name: None for f in TARGET_SCHEMA.fields}
    base.update(kw)
    return tuple(base[f.name] for f in TARGET_SCHEMA.fields)


def test_reissue_and_correction(spark):
    # Made-up sales: a record, its re-issue, a price correction and two units of one sale.
    t1, t2, t3 = (dt.datetime(2024, 1, 8, 1, 5), dt.datetime(2024, 1, 15, 1, 5),
                  dt.datetime(2024, 1, 22, 1, 5))
    c, s = dt.datetime(2023, 11, 20), dt.datetime(2024, 1, 2)
    common = dict(property_id="1001", street_no="12", street_name="Alpha St",
                  locality="Sampleton", contract_date=c, settlement_date=s,
                  property_category="R", property_description="RESIDENCE")
    rows = [
        _row(unique_row_id="a", processed_datetime=t1, sale_price=850000, postcode="2000",
             **common),
        # re-issue of the same record, one week later, with a missing postcode
        _row(unique_row_id="a", processed_datetime=t2, sale_price=850000, **common),
        # correction of the price
        _row(unique_row_id="b", processed_datetime=t3, sale_price=855000, postcode="2000",
             **common),
        # two units sharing identifier and sale: both stay
        _row(unique_row_id="u", processed_datetime=t1, property_id="1002", section_no="4",
             street_no="7A", locality="Sampleton", contract_date=c, settlement_date=s,
             sale_price=610000, property_category="R", property_description="RESIDENCE"),
        _row(unique_row_id="u", processed_datetime=t1, property_id="1002", section_no="5",
             street_no="7A", locality="Sampleton", contract_date=c, settlement_date=s,
             sale_price=610000, property_category="R", property_description="RESIDENCE"),
    ]
    df = spark.createDataFrame(rows, TARGET_SCHEMA)
    exact = S.dedup_exact(df)
    assert exact.count() == 4
    merged = exact.where("unique_row_id = 'a'").collect()[0]
    assert merged.processed_datetime == t2 and merged.postcode == "2000"
    staged = S.stage_sales(df).orderBy("unique_row_id", "unit_number").collect()
    assert [(r.unique_row_id, r.sale_price, r.property_type, r.property_type_flag)
            for r in staged] == [
        ("b", 855000, "HOUSE", None),
        ("u", 610000, "UNIT/APARTMENT", "TOWNHOUSE_WITH_UNIT_FLAG"),
        ("u", 610000, "UNIT/APARTMENT", "TOWNHOUSE_WITH_UNIT_FLAG")]


def test_result_independent_of_partitioning(spark, small_dir):
    h = read_sale_history(spark, small_dir)
    a = rows_of(S.stage_sales(h), STAGED_COLUMNS)
    b = rows_of(S.stage_sales(h.repartition(13, F.rand(7))), STAGED_COLUMNS)
    assert_same_rows(a, b)


def test_staging_moves_rows_once(spark, small_dir):
    plan = S.stage_sales(read_sale_history(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1

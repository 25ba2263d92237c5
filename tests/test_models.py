"""Clusters, history, repeat-sales index, incremental upsert, exports and data tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from parcelflow.operators import analytics as A
from parcelflow.operators import dimensions as D
from parcelflow.operators import staging as S
from parcelflow.operators.clusters import NODE_COLUMNS, property_identity_clusters
from parcelflow.operators.repeat_sales import repeat_sales_index
from parcelflow.plans import jobs
from parcelflow.schemas import TARGET_COLUMNS
from parcelflow.sources.tables import load_region_seed, read_sale_history
from tests.compare import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def staged_pdf(spark, small_dir):
    return S.stage_sales(read_sale_history(spark, small_dir)).toPandas()


def _none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def test_clusters_match_union_find(spark, small_dir, staged_pdf):
    got = {r.node_key: (r.cluster_id, r.cluster_size) for r in
           property_identity_clusters(S.stage_sales(read_sale_history(spark, small_dir)))
           .collect()}
    nodes = {tuple(_none(v) for v in row) for row in
             staged_pdf[NODE_COLUMNS].itertuples(index=False)}
    key = {n: "|".join("" if v is None else str(v) for v in n) for n in nodes}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for n in nodes:
        pid, unit, num, name, sub, pc = n
        if pid not in (None, ""):
            groups[("P", pid, unit)].append(n)
        if None not in (num, name, sub, pc):
            groups[("A", unit, num, name, sub, pc)].append(n)
    for members in groups.values():
        for m in members[1:]:
            parent[find(m)] = find(members[0])
    comp = defaultdict(list)
    for n in nodes:
        comp[find(n)].append(n)
    expected = {}
    for members in comp.values():
        cid = min((key[m] for m in members), key=lambda s: s.encode("utf-8"))
        for m in members:
            expected[key[m]] = (cid, len(members))
    assert got == expected


def test_attribute_history_versions(spark, small_dir, staged_pdf):
    got = jobs.property_attribute_history(spark, small_dir).toPandas()
    tracked = ["unit_number", "street_number", "street_name", "suburb", "postcode", "zoning",
               "property_category", "land_area_sqm", "area_type"]
    df = staged_pdf[(staged_pdf.property_id.notna()) & (staged_pdf.property_id != "")
                    & staged_pdf.processed_datetime.notna()]
    n_versions = 0
    for _, g in df.groupby("property_id"):
        g = g.sort_values(["processed_datetime", "unique_row_id"])
        prev = None
        for row in g[tracked].itertuples(index=False):
            cur = tuple(_none(v) for v in row)
            if cur != prev:
                n_versions += 1
            prev = cur
    assert len(got) == n_versions
    last = got.sort_values(["property_id", "version"]).groupby("property_id").tail(1)
    assert last.valid_to.isna().all()


def test_repeat_sales_index_matches_least_squares(spark, small_dir):
    staged = S.stage_sales(read_sale_history(spark, small_dir))
    seed = load_region_seed(spark, f"{small_dir}/postcode_regions.parquet")
    got = {(r.gccsa_name, r.year): r["index"] for r in repeat_sales_index(staged, seed).collect()}
    pairs = (A.sale_pairs(staged).join(D.dominant_region(seed).select("postcode", "gccsa_name"),
                                       "postcode", "left")
             .where((F.col("prev_price") > 0) & (F.col("sale_price") > 0))
             .select("gccsa_name", F.year("prev_contract_date").alias("y1"),
                     F.year("contract_date").alias("y2"), "prev_price", "sale_price")
             .where("y1 < y2").toPandas())
    assert got, "no index rows"
    for region, g in pairs.groupby("gccsa_name", dropna=False):
        region = _none(region)
        years = sorted(y for (r, y) in got if r == region)
        if not years:
            continue
        free = [y for y in years if y != 2001]
        sub = g[g.y1.isin(years) & g.y2.isin(years)]
        x = np.zeros((len(sub), len(free)))
        for i, (a, b) in enumerate(zip(sub.y1, sub.y2)):
            if b in free:
                x[i, free.index(b)] += 1
            if a in free:
                x[i, free.index(a)] -= 1
        y = np.log(sub.sale_price.values / sub.prev_price.values)
        beta = np.linalg.lstsq(x, y, rcond=None)[0]
        for yr, b in zip(free, beta):
            assert abs(got[(region, yr)] - 100 * math.exp(b)) < 1e-6 * max(1, got[(region, yr)])


def test_csv_round_trips(spark, small_dir):
    got = jobs.export_csv(spark, small_dir)
    assert_same_rows(rows_of(got), rows_of(jobs.union_batches(spark, small_dir), got.columns))
    raw = jobs.export_year_csv(spark, small_dir)
    blanks = raw.where(F.col("section_no") == "").count()
    assert blanks > 0 and raw.where(F.col("section_no").isNull()).count() == 0


def test_calendar_rows(spark):
    dates = {r.full_date.isoformat(): r for r in D.build_dim_dates(spark).collect()}
    assert len(dates) == 14974 and "2030-12-31" not in dates
    for day, dow, iso, yw in [("1990-01-01", 2, "1990-W01", 199000),
                              ("2021-01-01", 6, "2020-W53", 202100),
                              ("2023-01-01", 1, "2022-W52", 202301),
                              ("2024-12-30", 2, "2025-W01", 202452),
                              ("2030-12-30", 2, "2031-W01", 203052)]:
        r = dates[day]
        assert (r.day_of_week_num, r.iso_week, r.year_week_id) == (dow, iso, yw)
    r = dates["2024-02-29"]
    assert (r.month_name, r.day_of_week_name, r.date_id) == ("February", "Thursday", 20240229)


def test_approximations_within_bounds(spark, small_dir, staged_pdf):
    got = jobs.approx_distinct_properties(spark, small_dir).collect()
    df = staged_pdf[staged_pdf.contract_date.notna() & staged_pdf.property_id.notna()
                    & (staged_pdf.property_id != "")].copy()
    df["year"] = pd.to_datetime(df.contract_date).dt.year
    df["unit"] = df.unit_number.fillna("\u0000null")
    exact = df.groupby("year")[["property_id", "unit"]].apply(
        lambda g: len(set(zip(g.property_id, g.unit))))
    for r in got:
        assert abs(r.approx_properties - exact[r.year]) <= 0.05 * exact[r.year]
    med = jobs.approx_median_price_trend(spark, small_dir).collect()
    exact_rows = {(r.year, r.property_type, r.gccsa_name): r for r in
                  jobs.median_price_trend(spark, small_dir).collect()}
    assert len(med) == len(exact_rows)
    for r in med:
        e = exact_rows[(r.year, r.property_type, r.gccsa_name)]
        assert (r.sales, r.priced) == (e.sales, e.priced)
        assert (r.approx_median is None) == (e.median_price is None)
    seed = load_region_seed(spark, f"{small_dir}/postcode_regions.parquet")
    sales = D.with_region(A.dated_sales(S.stage_sales(read_sale_history(spark, small_dir))), seed)
    prices = {(r.year, r.property_type, r.gccsa_name): r.prices for r in sales.groupBy(
        "year", "property_type", "gccsa_name").agg(F.sort_array(F.collect_list("sale_price")).alias("prices"))
        .collect()}
    for r in med:
        found = prices[(r.year, r.property_type, r.gccsa_name)]
        if found:
            ranks = [i + 1 for i, price in enumerate(found) if price == r.approx_median]
            allowed = max(1, 0.01 * len(found))
            assert min(abs(rank - math.ceil(len(found) / 2)) for rank in ranks) <= allowed


def test_streamed_load_equals_batch_load(spark, small_dir):
    streamed = jobs.stream_record_ingest(spark, small_dir)
    batch = jobs.ingest_record_files(spark, small_dir)
    assert_same_rows(rows_of(streamed), rows_of(batch, streamed.columns))
    weekly = {(r.week_start, r.lga_code): r.records
              for r in jobs.stream_weekly_volume(spark, small_dir).collect()}
    parsed = jobs.union_batches(spark, small_dir).where("processed_datetime is not null")
    assert sum(weekly.values()) == parsed.count()
    assert all(ws.weekday() == 0 for ws, _ in weekly)
    expected = {}
    for r in parsed.select("processed_datetime", "lga_code").collect():
        day = r.processed_datetime.date()
        key = (day - dt.timedelta(days=day.weekday()), r.lga_code)
        expected[key] = expected.get(key, 0) + 1
    assert weekly == expected


def test_materialize_models_twice(spark, small_dir):
    a = sorted(tuple(r) for r in jobs.materialize_models(spark, small_dir).collect())
    b = sorted(tuple(r) for r in jobs.materialize_models(spark, small_dir).collect())
    assert a == b and [m for m, _, _ in a] == ["dim_dates", "dim_location", "staged_sales"]


def test_ingest_counts_laws(spark, small_dir):
    counts = jobs.ingest_counts(spark, small_dir).collect()
    for r in counts:
        assert r.files_lost + r.files_failed <= r.files_collected
    assert sum(r.records_saved for r in counts) == jobs.union_batches(spark, small_dir).count()
    rec = {r.stage: r.rows for r in jobs.reconcile_counts(spark, small_dir).collect()}
    assert rec["target_after"] == rec["target_before"] + rec["inserted_rows"]
    assert rec["parsed_rows"] == rec["residential_records"]


def test_region_choice_and_location_keys(spark):
    from parcelflow.schemas import REGION_SEED_SCHEMA
    # Made-up lookup rows: single region, split postcode, mostly out of state, exact tie.
    seed = spark.createDataFrame([
        ("2000", "1GSYD", "Greater Sydney", 1.0, None, None, "0"),
        ("2500", "1GSYD", "Greater Sydney", 0.2, None, None, "0"),
        ("2500", "1RNSW", "Rest of NSW", 0.8, None, None, "0"),
        ("2620", "XOTHER", "Elsewhere", 0.9, None, None, "0"),
        ("2620", "1RNSW", "Rest of NSW", 0.1, None, None, "0"),
        ("2700", "1RNSW", "Rest of NSW", 0.5, None, None, "0"),
        ("2700", "1GSYD", "Greater Sydney", 0.5, None, None, "0"),
    ], REGION_SEED_SCHEMA)
    got = {r.postcode: r.gccsa_code for r in D.dominant_region(seed).collect()}
    assert got == {"2000": "1GSYD", "2500": "1RNSW", "2620": "1RNSW", "2700": "1GSYD"}
    staged = spark.createDataFrame(
        [("2000", "SAMPLETON", "001"), ("2000", "SAMPLETON", None), ("2999", "NOWHERE", "002")],
        "postcode string, suburb string, lga_code string")
    locs = {(r.postcode, r.lga_code): (r.location_id, r.gccsa_code)
            for r in D.dim_location(staged, seed).collect()}
    assert locs[("2000", "001")] == ("9e1542aaf75224a2e7bbdafb78bb669e", "1GSYD")
    assert locs[("2000", None)] == ("00a0b7b594cb3a7854be68378c721bd0", "1GSYD")
    assert locs[("2999", "002")][1] is None


def test_clusters_on_a_long_chain(spark):
    from parcelflow.operators.clusters import connected_labels
    # Made-up nodes linked in one chain: n0 - n1 - ... - n299 through shared groups.
    n = 300
    nodes = spark.createDataFrame([(f"n{i:03d}",) for i in range(n)], "node_key string")
    links = [(f"n{i:03d}", f"g{i}") for i in range(n - 1)] + \
            [(f"n{i + 1:03d}", f"g{i}") for i in range(n - 1)]
    members = spark.createDataFrame(links, "node_key string, group_key string")
    labels = {r.node_key: r.label for r in connected_labels(members, nodes).collect()}
    assert set(labels.values()) == {"n000"} and len(labels) == n


def test_reconciled_counts_match_the_single_jobs(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/record_lines.parquet").select("file_path", "source_year").toPandas()
    data = lines[lines["file_path"].str.lower().str.endswith(".dat")]
    names = data["file_path"].str.rsplit("/", n=1).str[-1]
    chosen = set(data.groupby([data["source_year"], names])["file_path"].max())
    rejected = {r.file_path for r in jobs.quarantine_files(spark, small_dir).select("file_path").collect()}

    def accepted(job):
        return sum(r.file_path in chosen - rejected for r in job(spark, small_dir).select("file_path").collect())

    before = read_sale_history(spark, small_dir)
    inserted = jobs.ingest_record_files(spark, small_dir).select(*TARGET_COLUMNS)
    residential = accepted(jobs.filter_residential)
    expected = {
        "lines_read": len(data), "files_rejected": len(chosen & rejected),
        "sale_records": accepted(jobs.filter_sale_records), "residential_records": residential,
        "parsed_rows": residential, "target_before": before.count(), "inserted_rows": inserted.count(),
        "target_after": before.count() + inserted.count(),
        "staged_rows": S.stage_sales(before.select(*TARGET_COLUMNS).unionByName(inserted)).count()}
    assert {r.stage: r.rows for r in jobs.reconcile_counts(spark, small_dir).collect()} == expected

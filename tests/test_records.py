"""Record-file scanning, filtering, parsing and quarantine."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from parcelflow.operators import records as R
from parcelflow.schemas import RECORD_LINE_SCHEMA, SALE_COLUMNS
from tests import reference_parser as P
from tests.compare import assert_same_rows, rows_of

# Made-up record file used by several tests: a header, sales (a re-issue, a price
# correction, two units sharing a sale, a blank identifier with bad values),
# a shop sale, a legal-description line and a trailer.
GOOD_DAT = [
    "A;header",
    "B;001;1001;1;20240108 01:05;;;12;Alpha St;Sampleton;2000;650.5;M;20231120;20240102;850000;R2;R;Residence;",
    "B;001;1001;2;20240115 01:05;;;12;Alpha St;Sampleton;2000;650.5;M;20231120;20240102;850000;R2;R;RESIDENCE;",
    "B;001;1001;3;20240122 01:05;;;12;Alpha St;Sampleton;2000;650.5;M;20231120;20240102;855000;R2;R;RESIDENCE;",
    "B;001;1002;4;20240108 01:05;The Towers;4;7A;Beta Rd;Sampleton;2000;;;20231201;20240103;610000;;R;RESIDENCE;",
    "B;001;1002;5;20240108 01:05;The Towers;5;7A;Beta Rd;Sampleton;2000;;;20231201;20240103;610000;;R;RESIDENCE;",
    "B;002;;6;20240108 01:05;;;13 b;Gamma Ln;Testvale;25O0;1.5;H;19891230;20240230;;RU1;V; vacant land ;",
    "B;002;1003;7;20240108 01:05;;;9A;Delta Av;Testvale;2500;651.5;M;19891231;20240104;400000;R2;R;RESIDENCE;",
    "B;002;1004;8;20240108 01:05;;;1;Shop St;Testvale;2500;90;M;20231205;20240105;300000;B1;3;SHOP;",
    "C;002;1004;ignored",
    "Z;trailer",
]


def lines_df(spark, files: dict[str, list[bytes]], year: int = 2024):
    rows, lid = [], 0
    for path, lines in files.items():
        for i, ln in enumerate(lines, 1):
            rows.append((lid, year, path, i, ln))
            lid += 1
    return spark.createDataFrame(rows, RECORD_LINE_SCHEMA)


def test_good_file_parses(spark):
    df = lines_df(spark, {"2024/01/good.DAT": [s.encode() for s in GOOD_DAT]})
    scanned = R.scan_records(df)
    parsed = R.with_fingerprint(R.parse_sales(R.filter_residential(R.filter_sale_records(scanned)),
                                              keep=["line_no"])).orderBy("line_no").collect()
    assert len(parsed) == 7
    assert len({r.unique_row_id for r in parsed}) == 5
    assert [r.unique_row_id[:8] for r in parsed] == [
        "6b7e6576", "6b7e6576", "f6075bee", "3ae70519", "3ae70519", "d41d8cd9", "9df777a3"]
    assert [r.land_area_sqm for r in parsed] == [650, 650, 650, None, None, 2, 652]
    blank = parsed[5]
    assert blank.property_id == "" and blank.postcode is None
    assert blank.contract_date is None and blank.settlement_date is None
    assert blank.property_description == "VACANT LAND"
    assert parsed[6].contract_date == dt.datetime(1989, 12, 31)


def test_quarantine_whole_files(spark):
    ok = [s.encode() for s in GOOD_DAT[:3]]
    files = {
        "2024/a.DAT": ok + [b"B;001;9"],
        "2024/b.dat": ok + [b"Z;\xff"],
        "2024/c.DAT": [b"A;x", b"Z;y"],
        "2024/d.dat": ok,
        "2024/readme.txt": [b"B;short"],
    }
    scanned = R.scan_records(lines_df(spark, files))
    bad = {r.file_path: (r.reason, r.bad_lines, r.first_bad_line)
           for r in R.quarantine_files(scanned).collect()}
    assert bad == {"2024/a.DAT": ("short_record", 1, 4), "2024/b.dat": ("invalid_utf8", 1, 4)}
    rows = sorted((r.file_path, r.line_no, r.reason) for r in R.quarantine_rows(scanned).collect())
    assert rows == [("2024/a.DAT", 4, "short_record"), ("2024/b.dat", 4, "invalid_utf8")]


def test_base_name_rule(spark):
    files = {"2024/01/x.dat": [b"A"], "2024/02/x.dat": [b"A"], "2024/02/y.DAT": [b"A"]}
    sel = {r.file_path: (r.kept, r.collisions)
           for r in R.select_record_files(R.scan_records(lines_df(spark, files))).collect()}
    assert sel == {"2024/01/x.dat": (False, 2), "2024/02/x.dat": (True, 2),
                   "2024/02/y.DAT": (True, 1)}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_parse_matches_plain_python(spark, data_root, which):
    d = os.path.join(data_root, which)
    table = pq.read_table(f"{d}/record_lines.parquet").to_pylist()
    expected = []
    for row in table:
        ok, f = P.fields_of(row["line"])
        if ok and P.is_residential(f):
            p = P.parse_line(f)
            expected.append((row["line_id"], P.fingerprint(p), *[p[c] for c in SALE_COLUMNS]))
    scanned = R.scan_records(spark.read.parquet(f"{d}/record_lines.parquet"))
    res = R.filter_residential(R.filter_sale_records(scanned))
    got = R.with_fingerprint(R.parse_sales(res, keep=["line_id"]))
    assert_same_rows(rows_of(got, ["line_id", "unique_row_id", *SALE_COLUMNS]), expected)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_scan_matches_plain_python(spark, data_root, which):
    d = os.path.join(data_root, which)
    table = pq.read_table(f"{d}/record_lines.parquet").to_pylist()
    expected = []
    for row in table:
        ok, f = P.fields_of(row["line"])
        expected.append((row["line_id"], ok, f))
    got = R.scan_records(spark.read.parquet(f"{d}/record_lines.parquet"))
    assert_same_rows(rows_of(got, ["line_id", "valid_utf8", "fields"]), expected)


def test_date_guard_keeps_rows(spark):
    df = spark.createDataFrame([(1, "19891230"), (2, "19891231"), (3, "20240230"),
                                (4, " 20240101"), (5, "22620411"), (6, "22620412")],
                               "id int, s string")
    from parcelflow.functions.dates import guard_range, parse_compact_date
    got = dict(df.select("id", guard_range(parse_compact_date(F.col("s"))).alias("d"))
               .collect())
    assert got == {1: None, 2: dt.datetime(1989, 12, 31), 3: None, 4: None,
                   5: dt.datetime(2262, 4, 11), 6: None}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_raw_parse_matches_plain_python(spark, data_root, which):
    import re
    d = os.path.join(data_root, which)

    def number(s):
        s = P.strip(s)
        if not P.NUM.match(s):
            return None
        v = float(s)
        return None if v != v or v in (float("inf"), float("-inf")) else v

    def whole(s):
        s = P.strip(s)
        return int(s) if re.fullmatch(r"[+-]?[0-9]+", s) else None

    expected = []
    for row in pq.read_table(f"{d}/record_lines.parquet").to_pylist():
        ok, f = P.fields_of(row["line"])
        if ok and P.is_residential(f):
            expected.append((row["line_id"], f[1], whole(f[2]), P._datetime(f[4]), f[5] or None,
                             f[6], f[7], f[8], f[9], f[10], number(f[11]), f[12], P._date(f[13]),
                             P._date(f[14]), number(f[15]), f[16], f[17], P.strip(f[18]).upper()))
    scanned = R.scan_records(spark.read.parquet(f"{d}/record_lines.parquet"))
    got = R.parse_sales_raw(R.filter_residential(R.filter_sale_records(scanned)), keep=["line_id"])
    assert_same_rows(rows_of(got), expected)


def test_filters_and_date_guard_match_plain_python(spark, small_dir):
    table = pq.read_table(f"{small_dir}/record_lines.parquet").to_pylist()
    scanned = R.scan_records(spark.read.parquet(f"{small_dir}/record_lines.parquet"))
    sale = R.filter_sale_records(scanned)
    res = R.filter_residential(sale)
    exp_sale, exp_res, exp_guard = set(), set(), []
    for row in table:
        ok, f = P.fields_of(row["line"])
        if ok and f[0] == "B":
            exp_sale.add(row["line_id"])
            if P.is_residential(f):
                exp_res.add(row["line_id"])
                exp_guard.append((row["line_id"], P._guard(P._datetime(f[4])),
                                  P._guard(P._date(f[13])), P._guard(P._date(f[14]))))
    assert {r[0] for r in sale.select("line_id").collect()} == exp_sale
    assert {r[0] for r in res.select("line_id").collect()} == exp_res
    f = F.col("fields")
    from parcelflow.functions.dates import parse_compact_date, parse_compact_datetime
    unguarded = res.select("line_id", parse_compact_datetime(F.get(f, 4)).alias("processed_datetime"),
                           parse_compact_date(F.get(f, 13)).alias("contract_date"),
                           parse_compact_date(F.get(f, 14)).alias("settlement_date"))
    assert_same_rows(rows_of(R.guard_date_range(unguarded)), exp_guard)

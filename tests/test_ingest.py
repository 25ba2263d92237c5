"""Loading: archive expansion, insert-only merge laws and a plain-Python check of the load."""

from __future__ import annotations

import io
import os
import re
import zipfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from parcelflow.plans import ingest as I
from parcelflow.schemas import SALE_COLUMNS
from parcelflow.workspace import new_run_dir
from tests import reference_parser as P
from tests.compare import assert_same_rows, rows_of


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, body in members.items():
            z.writestr(name, body)
    return buf.getvalue()


def _archives(spark, blobs):
    return spark.createDataFrame(blobs, "archive_id bigint, archive_year int, archive_name string, "
                                        "content binary")


def plain_record_load(d: str) -> list[tuple]:
    """The record-file load computed line by line in Python."""
    lines = pq.read_table(f"{d}/record_lines.parquet").to_pylist()
    files = defaultdict(list)
    for r in lines:
        files[r["file_path"]].append(r)
    winners = {}
    for path, rows in files.items():
        if not path.lower().endswith(".dat"):
            continue
        key = (rows[0]["source_year"], path.rsplit("/", 1)[-1])
        winners[key] = max(winners.get(key, ""), path)
    parsed = []
    for path in winners.values():
        rows = sorted(files[path], key=lambda r: r["line_no"])
        decoded = [P.fields_of(r["line"]) for r in rows]
        if any(not ok for ok, _ in decoded):
            continue
        if any(f[0] == "B" and len(f) < 19 for _, f in decoded):
            continue
        for r, (_, f) in zip(rows, decoded):
            if P.is_residential(f):
                p = P.parse_line(f)
                parsed.append((P.fingerprint(p), r["source_year"], p))
    loaded = set(pq.read_table(f"{d}/sale_history.parquet").column("unique_row_id").to_pylist())
    first = {}
    for fp, year, _ in parsed:
        first[fp] = min(first.get(fp, year), year)
    return [(fp, *[p[c] for c in SALE_COLUMNS], year) for fp, year, p in parsed
            if fp not in loaded and first[fp] == year]


def plain_archive_load(d: str, year: int | None = None) -> list[tuple]:
    """The archive load computed in Python: expand, select, reject, parse, insert-only."""
    import re as _re
    arch = pq.read_table(f"{d}/sale_archives.parquet").to_pylist()
    members = []

    def walk(data, prefix, aid, yr):
        with zipfile.ZipFile(io.BytesIO(data)) as z:
            for info in z.infolist():
                if info.is_dir():
                    continue
                body = z.read(info)
                path = prefix + info.filename
                if info.filename.lower().endswith(".zip"):
                    walk(body, path + "/", aid, yr)
                else:
                    members.append((aid, yr, path, body))

    for a in arch:
        if year is None or a["archive_year"] == year:
            walk(a["content"], "", a["archive_id"], a["archive_year"])
    winners = {}
    for aid, yr, path, body in members:
        if path.lower().endswith(".dat"):
            key = (yr, path.rsplit("/", 1)[-1])
            if key not in winners or path > winners[key][2]:
                winners[key] = (aid, yr, path, body)
    parsed = []
    for aid, yr, path, body in winners.values():
        try:
            text = body.decode("utf-8")
        except UnicodeDecodeError:
            continue
        text = _re.sub(r"(\r\n|\r|\n)$", "", text)
        fields = [P.strip(ln).split(";") for ln in _re.split(r"\r\n|\r|\n", text)]
        if any(f[0] == "B" and len(f) < 19 for f in fields):
            continue
        for f in fields:
            if P.is_residential(f):
                p = P.parse_line(f)
                parsed.append((P.fingerprint(p), yr, p))
    loaded = set(pq.read_table(f"{d}/sale_history.parquet").column("unique_row_id").to_pylist())
    first = {}
    for fp, yr, _ in parsed:
        first[fp] = min(first.get(fp, yr), yr)
    return [(fp, *[p[c] for c in SALE_COLUMNS], yr) for fp, yr, p in parsed
            if fp not in loaded and first[fp] == yr]


def test_loose_record_files_load_like_the_line_table(spark, small_dir):
    """Record files written to storage read back line for line, bytes intact."""
    from parcelflow.sources.record_files import read_record_files
    lines = pq.read_table(f"{small_dir}/record_lines.parquet").to_pylist()
    root = new_run_dir(spark, "test-loose-files")
    files = defaultdict(list)
    for r in lines:
        files[r["file_path"]].append(r)
    expected = []
    for path, rows in files.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        content = b"\n".join(r["line"] for r in sorted(rows, key=lambda r: r["line_no"])) + b"\n"
        with open(f"{root}/{path}", "wb") as fh:
            fh.write(content)
        if path.lower().endswith(".dat"):
            # Universal line ends: CR, LF and CRLF all end a line.
            parts = re.split(rb"\r\n|\r|\n", re.sub(rb"(\r\n|\r|\n)$", b"", content))
            expected += [(path, i + 1, part) for i, part in enumerate(parts)]
    got = read_record_files(spark, root)
    assert_same_rows(rows_of(got, ["file_path", "line_no", "line"]), expected)
    years = {r.file_path: r.source_year for r in got.select("file_path", "source_year")
             .distinct().collect()}
    assert years and all(y == int(p[:4]) for p, y in years.items())


def test_load_rejects_match_plain_python(spark, small_dir):
    from parcelflow.plans import jobs
    got = {(r.source, r.file_path, r.reason) for r in jobs.load_rejects(spark, small_dir).collect()}
    arch = pq.read_table(f"{small_dir}/sale_archives.parquet").to_pylist()
    members = {}

    def walk(data, prefix, yr):
        with zipfile.ZipFile(io.BytesIO(data)) as z:
            for info in z.infolist():
                if info.is_dir():
                    continue
                body, path = z.read(info), prefix + info.filename
                if info.filename.lower().endswith(".zip"):
                    walk(body, path + "/", yr)
                elif path.lower().endswith(".dat"):
                    key = (yr, path.rsplit("/", 1)[-1])
                    if key not in members or path > members[key][0]:
                        members[key] = (path, body)

    for a in arch:
        walk(a["content"], "", a["archive_year"])
    expected = set()
    for path, body in members.values():
        try:
            text = body.decode("utf-8")
        except UnicodeDecodeError:
            expected.add(("archives", path, "invalid_utf8"))
            continue
        fields = [P.strip(ln).split(";") for ln in re.split(r"\r\n|\r|\n", text)]
        if any(f[0] == "B" and len(f) < 19 for f in fields):
            expected.add(("archives", path, "short_record"))
    lines = pq.read_table(f"{small_dir}/record_lines.parquet").to_pylist()
    files = defaultdict(list)
    for r in lines:
        files[r["file_path"]].append(r)
    winners = {}
    for path, rows in files.items():
        if path.lower().endswith(".dat"):
            key = (rows[0]["source_year"], path.rsplit("/", 1)[-1])
            winners[key] = max(winners.get(key, ""), path)
    for path in winners.values():
        decoded = [P.fields_of(r["line"]) for r in files[path]]
        if any(not ok for ok, _ in decoded):
            expected.add(("record_files", path, "invalid_utf8"))
        elif any(f[0] == "B" and len(f) < 19 for _, f in decoded):
            expected.add(("record_files", path, "short_record"))
    assert got == expected


def _plain_members(d):
    arch = pq.read_table(f"{d}/sale_archives.parquet").to_pylist()
    out = []

    def walk(data, prefix, aid, yr):
        with zipfile.ZipFile(io.BytesIO(data)) as z:
            for info in z.infolist():
                if info.is_dir():
                    continue
                body, path = z.read(info), prefix + info.filename
                if info.filename.lower().endswith(".zip"):
                    walk(body, path + "/", aid, yr)
                else:
                    out.append((aid, yr, path, body))

    for a in arch:
        walk(a["content"], "", a["archive_id"], a["archive_year"])
    return out


def test_archive_members_and_selection_match_plain_python(spark, small_dir):
    from parcelflow.plans import jobs
    members = _plain_members(small_dir)
    assert_same_rows(rows_of(jobs.expand_archives(spark, small_dir)), members)
    best, count = {}, defaultdict(int)
    for aid, yr, path, _ in members:
        if path.lower().endswith(".dat"):
            key = (yr, path.rsplit("/", 1)[-1])
            count[key] += 1
            if key not in best or (path, aid) > best[key]:
                best[key] = (path, aid)
    expected = [(aid, yr, path, name, count[(yr, name)])
                for (yr, name), (path, aid) in best.items()]
    assert_same_rows(rows_of(jobs.select_data_files(spark, small_dir)), expected)


def test_ingest_counts_match_plain_python(spark, small_dir):
    from parcelflow.plans import jobs
    lines = pq.read_table(f"{small_dir}/record_lines.parquet").to_pylist()
    files = defaultdict(list)
    for r in lines:
        if r["file_path"].lower().endswith(".dat"):
            files[r["file_path"]].append(r)
    winners = {}
    for path, rows in files.items():
        key = (rows[0]["source_year"], path.rsplit("/", 1)[-1])
        winners[key] = max(winners.get(key, ""), path)
    per_year = defaultdict(lambda: [0, 0, 0, 0])
    for path, rows in files.items():
        year = rows[0]["source_year"]
        c = per_year[year]
        c[0] += 1
        if winners[(year, path.rsplit("/", 1)[-1])] != path:
            c[1] += 1
            continue
        decoded = [P.fields_of(r["line"]) for r in rows]
        if any(not ok for ok, _ in decoded) or any(f[0] == "B" and len(f) < 19
                                                   for _, f in decoded):
            c[2] += 1
            continue
        c[3] += sum(1 for _, f in decoded if P.is_residential(f))
    expected = [(y, *c) for y, c in per_year.items()]
    assert_same_rows(rows_of(jobs.ingest_counts(spark, small_dir)), expected)


def test_archive_contents_are_not_shuffled_after_selection(spark, small_dir):
    archives = spark.read.parquet(f"{small_dir}/sale_archives.parquet")
    good, rejected = I.archive_files(spark, archives, new_run_dir(spark, "test-archives"))
    plan = good._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    shuffles = [row for row in rejected._jdf.queryExecution().executedPlan().toString().splitlines()
                if "Exchange hashpartitioning" in row]
    assert shuffles and not any("content" in row for row in shuffles)

"""Loading record files and archives into the sales target.

The load is insert-only: a parsed record is inserted when its fingerprint is
not yet in the target, and when one fingerprint appears in several years of
one load only the earliest year's lines are inserted (repeated lines of that
year all stay, since distinct units of one sale share a fingerprint).  New
rows are staged to storage before they are appended, because the anti-join
that finds them must not see its own output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.operators.records import (INVALID_UTF8, SHORT_RECORD, base_name, excluded_files, file_table,
                                          filter_residential, filter_sale_records, is_data_file, parse_sales,
                                          parse_sales_raw, scan_records, union_batches,
                                          with_fingerprint)
from parcelflow.schemas import SALE_COLUMNS, TARGET_COLUMNS, TARGET_SCHEMA
from parcelflow.sources.archives import (checked_members, expand_archives, is_data_member, member_lines,
                                         read_archive_folder, select_data_files)
from parcelflow.sources.catalog import create_table, replace_partitions
from parcelflow.sources.target import SalesTable
from parcelflow.sources.yearly import scan_yearly_parquet, write_yearly_parquet
from parcelflow.operators.joins import lookup_join
from parcelflow.workspace import cut_lineage


# Inserted rows as staged before an append: target columns and the source year.
NEW_ROW_SCHEMA = T.StructType(TARGET_SCHEMA.fields
                              + [T.StructField("source_year", T.IntegerType())])


@dataclass
class LoadResult:
    inserted: DataFrame        # target columns + source_year, as appended
    rejected: DataFrame        # file_path, source_year, reason
    yearly: DataFrame | None   # (source_year, rows) of the yearly datasets written
    appended: bool             # whether anything was new


# Largest number of distinct batch fingerprints shipped to every task to pick
# the already-loaded ones out of the target scan without shuffling the target.
BATCH_ID_BROADCAST_LIMIT = 1_000_000


def loaded_among(target_ids: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """Distinct fingerprints of ``batch_ids`` that occur in ``target_ids``.

    A load is usually small next to the target, so the batch's distinct ids
    are broadcast (after their count is checked) and the target's id column is
    filtered map-side; only matches are shuffled.  A batch beyond the limit is
    joined with a shuffle, which an indexed target's ids need not take part in.
    """
    batch_ids = cut_lineage(batch_ids.select("unique_row_id").distinct())
    matches = lookup_join(target_ids.select("unique_row_id"), batch_ids, "unique_row_id",
                          "left_semi", max_rows=BATCH_ID_BROADCAST_LIMIT)
    return matches.distinct()


def new_rows(batch: DataFrame, target_ids: DataFrame, year_col: str = "source_year") -> DataFrame:
    """Batch rows to insert: fingerprint not loaded, and from its earliest year in the batch.

    The batch is reduced to one row per fingerprint (a partial aggregate, so a
    fingerprint repeated many times costs one row per task) before it meets
    the target; the final join back to the batch is an equi-join on (id, year).
    """
    first = cut_lineage(batch.groupBy("unique_row_id").agg(F.min(year_col).alias("_first")))
    fresh = first.join(loaded_among(target_ids, first), "unique_row_id", "left_anti")
    return batch.join(fresh.withColumnRenamed("_first", year_col),
                      ["unique_row_id", year_col], "left_semi")


def merge_insert_only(target_rows: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows whose fingerprint the target lacks; repeats inside the batch all stay."""
    loaded = loaded_among(target_rows, batch)
    return batch.join(loaded, "unique_row_id", "left_anti")


# ------------------------------------------------------------- record files

def rejected_files(files: DataFrame) -> DataFrame:
    """Files kept by the base-name rule but rejected whole, with the reason."""
    return files.where(F.col("kept") & F.col("reason").isNotNull()).select("file_path", "source_year", "reason")


@dataclass
class LoadCounts:
    """Row counts that a record-file load takes as its rows pass by, without reading them again."""
    lines: Observation         # lines_read
    records: Observation       # sale_records, residential_records
    parsed: Observation        # parsed_rows

    @classmethod
    def new(cls) -> "LoadCounts":
        return cls(Observation(), Observation(), Observation())

    def totals(self) -> dict[str, int]:
        """The counts of a finished load, in the order of its stages."""
        return self.lines.get | self.records.get | self.parsed.get


def record_file_batch(lines: DataFrame, counts: LoadCounts | None = None) -> tuple[DataFrame, DataFrame]:
    """(parsed rows with source_year, rejected files) for loose record-file lines.

    Files are selected by the base-name rule, then rejected whole on an
    invalid UTF-8 line or a short sale record.  The table of files is computed
    once, for both results.
    """
    scanned = scan_records(lines)
    counts = counts or LoadCounts.new()
    files = cut_lineage(file_table(scanned.observe(
        counts.lines, F.count_if(is_data_file(F.col("file_path"))).alias("lines_read"))))
    parsed = union_batches(scanned, excluded_files(files), counts.records)
    return parsed.observe(counts.parsed, F.count(F.lit(1)).alias("parsed_rows")), rejected_files(files)


def _load(spark: SparkSession, parsed: DataFrame, rejected: DataFrame, target: SalesTable,
          yearly_table: str | None, run_dir: str, step: str) -> LoadResult:
    yearly = None
    if yearly_table is not None:
        # The yearly datasets are the load's input from here on (as stored).
        yearly = write_yearly_parquet(parsed, yearly_table, f"{run_dir}/{step}-yearly")
        source = scan_yearly_parquet(spark, yearly_table, [r.source_year for r in yearly.collect()])
    else:
        source = parsed.select(*SALE_COLUMNS, "source_year")
    batch = with_fingerprint(source)
    staged_path = f"{run_dir}/{step}-new-rows"
    new_rows(batch, target.fingerprints()).select(*TARGET_COLUMNS, "source_year") \
        .write.mode("errorifexists").parquet(staged_path)
    inserted = spark.read.schema(NEW_ROW_SCHEMA).parquet(staged_path)
    appended = not inserted.isEmpty()
    if appended:
        target.append(inserted)
    return LoadResult(inserted, rejected, yearly, appended)


def ingest_record_files(spark: SparkSession, lines: DataFrame, target: SalesTable,
                        run_dir: str, yearly_table: str | None = None,
                        counts: LoadCounts | None = None) -> LoadResult:
    """Load loose record files: yearly datasets, rejects, new rows appended to the target."""
    parsed, rejected = record_file_batch(lines, counts)
    return _load(spark, parsed, rejected, target, yearly_table, run_dir, "records")


# What a year's loads inserted and from which files; a file without new rows has one empty row.
_LOADED_SCHEMA = T.StructType(TARGET_SCHEMA.fields + [T.StructField("file_path", T.StringType()),
                                                      T.StructField("step", T.StringType())])


def ingest_record_files_by_year(spark: SparkSession, lines: DataFrame, target: SalesTable) -> list[str]:
    """Resumable load: one append per source year, in ascending order; returns the steps done.

    Each step is first recorded with its new rows in a table beside the target
    (its name and ``_loads``) and then appended.  A restart appends a recorded step
    that the target lacks, and skips a year unless files have come since, because
    the step is named after the year's files.  Each year's new rows are computed
    against the target so far, which equals the earliest-year rule.

    Files that come later for a loaded year add their rows as if all had come at
    once: a sale issued again stays, since the year's own rows are not compared.
    A file that brings a loaded name again adds only new sales.
    """
    loads = f"{target.name}_loads"
    create_table(spark, loads, _LOADED_SCHEMA, "step")
    loaded = spark.table(loads).where("unique_row_id is not null")
    missing = loaded.join(loaded_among(target.fingerprints(), loaded), "unique_row_id", "left_anti")
    for step in sorted(r.step for r in missing.select("step").distinct().collect()):
        target.append(loaded.where(F.col("step") == step))
    parsed, _ = record_file_batch(lines)
    parsed = cut_lineage(parsed)
    done = {r.partition.removeprefix("step=") for r in spark.sql(f"SHOW PARTITIONS {loads}").collect()}
    files = lines.select("source_year", "file_path").distinct().groupBy("source_year").agg(
        F.hex(F.bit_xor(F.xxhash64("file_path"))).alias("files"))
    delivered = {r.source_year: r.files for r in files.collect()}
    steps = []
    for year in sorted(r.source_year for r in parsed.select("source_year").distinct().collect()):
        step = f"{year}-{delivered[year]}"
        if step in done:
            continue
        of_year = parsed.where(F.col("source_year") == year)
        earlier = spark.table(loads).where(F.col("step").startswith(f"{year}-"))
        known = earlier.select("file_path").distinct()
        own = earlier.where("unique_row_id is not null").select("unique_row_id").distinct()
        names = known.select(base_name(F.col("file_path")).alias("name")).distinct().withColumn("again", F.lit(True))
        rows = (with_fingerprint(of_year.select(*SALE_COLUMNS, "file_path")).join(known, "file_path", "left_anti")
                .withColumn("name", base_name(F.col("file_path"))).join(names, "name", "left"))
        present = loaded_among(target.fingerprints(), rows)
        new = rows.join(present, "unique_row_id", "left_anti").union(
            rows.where("again is null").join(own, "unique_row_id", "left_semi"))
        handled = of_year.select("file_path").distinct()
        replace_partitions(new.select(*TARGET_COLUMNS, "file_path").unionByName(handled, allowMissingColumns=True)
                           .withColumn("step", F.lit(step)), loads)
        target.append(spark.table(loads).where((F.col("step") == step) & F.col("unique_row_id").isNotNull()))
        steps.append(step)
    return steps


# ----------------------------------------------------------------- archives

def member_files(spark: SparkSession, members: DataFrame, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """The record files among archive members that are selected, split into lines, and their rejects.

    Record files are written once to the run folder: the selection needs all their
    names before the kept ones' lines are read.  Only paths take part in it; the
    members are then filtered where they are read.
    """
    members.where(is_data_member(F.col("member_path"))).write.mode("errorifexists").parquet(f"{run_dir}/members")
    members = spark.read.parquet(f"{run_dir}/members")
    chosen = cut_lineage(select_data_files(members).select("archive_id", "member_path"))
    checked = checked_members(lookup_join(members, chosen, ["archive_id", "member_path"], "left_semi"))
    bad = ~F.col("file_valid_utf8") | F.col("file_short_record")
    rejected = checked.where(bad).select(
        F.col("member_path").alias("file_path"), F.col("archive_year").alias("source_year"),
        F.when(~F.col("file_valid_utf8"), INVALID_UTF8).otherwise(SHORT_RECORD).alias("reason"),
        "archive_id").distinct().drop("archive_id")
    return member_lines(checked.where(~bad)), rejected


def archive_files(spark: SparkSession, archives: DataFrame, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """``member_files`` of archives stored as table rows."""
    return member_files(spark, expand_archives(archives), run_dir)


def member_sales(good: DataFrame, raw: bool = False) -> DataFrame:
    """Parsed residential sales of selected members' lines."""
    residential = filter_residential(filter_sale_records(good)).withColumn(
        "source_year", F.col("archive_year"))
    parse = parse_sales_raw if raw else parse_sales
    return parse(residential, keep=["member_path", "line_no", "source_year"])


def archive_batch(spark: SparkSession, archives: DataFrame, run_dir: str,
                  raw: bool = False) -> tuple[DataFrame, DataFrame]:
    good, rejected = archive_files(spark, archives, run_dir)
    return member_sales(good, raw), rejected


def load_archive_folder(spark: SparkSession, folder: str, table: str, run_dir: str) -> LoadResult:
    """Load all ZIP archives below ``folder`` into the sales table named ``table``.

    The table is created when missing and otherwise only added to; a repeated load
    adds nothing.  Parsed sales are stored in the run folder, because the load reads
    them twice and parsing takes longer than reading.
    """
    good, rejected = member_files(spark, read_archive_folder(spark, folder), run_dir)
    member_sales(good).select(*SALE_COLUMNS, "source_year").write.mode("errorifexists").parquet(f"{run_dir}/sales")
    return _load(spark, spark.read.parquet(f"{run_dir}/sales"), rejected, SalesTable(spark, table).ensure(), None, run_dir, "folder")


def ingest_archives(spark: SparkSession, archives: DataFrame, target: SalesTable,
                    run_dir: str, yearly_table: str | None = None) -> LoadResult:
    """Load yearly archives: expand, select, reject, parse, fingerprint, insert new rows."""
    parsed, rejected = archive_batch(spark, archives, run_dir)
    return _load(spark, parsed, rejected, target, yearly_table, run_dir, "archives")


def reload_archive_year(spark: SparkSession, archives: DataFrame, year: int,
                        target: SalesTable, run_dir: str, yearly_table: str) -> LoadResult:
    """Reload one archive year: replace its yearly dataset and merge its new rows."""
    one = archives.where(F.col("archive_year") == year)
    parsed, rejected = archive_batch(spark, one, run_dir)
    return _load(spark, parsed, rejected, target, yearly_table, run_dir, f"archives-{year}")

"""Ready-to-run jobs over a data folder.

Each function takes a session and a folder holding the input tables (one
Parquet dataset per table: ``sale_history``, ``record_lines``,
``sale_archives``, ``postcode_regions``, ``lga_names``) and returns the job's
result as a DataFrame.  Jobs that write (targets, yearly datasets, tables)
write into a fresh folder below the shared working folder, so a run never
touches earlier output; the returned DataFrame is read back from what was
written.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.functions.classify import property_type, property_type_flag
from parcelflow.functions.dates import parse_compact_date, parse_compact_datetime
from parcelflow.operators import analytics as A
from parcelflow.operators import audit as AU
from parcelflow.operators import dimensions as D
from parcelflow.operators import quality as Q
from parcelflow.operators import records as R
from parcelflow.operators import staging as S
from parcelflow.operators import valuation as V
from parcelflow.operators.clusters import property_identity_clusters as _clusters
from parcelflow.operators.repeat_sales import repeat_sales_index as _rsi
from parcelflow.plans import ingest as I
from parcelflow.plans import models as M
from parcelflow.plans.incremental import upsert_staged, write_staged_table
from parcelflow.streaming.record_stream import RecordStream, WeeklyVolume, start
from parcelflow.schemas import RAW_SALE_SCHEMA, SALE_COLUMNS, SALE_SCHEMA, TARGET_COLUMNS
from parcelflow.sources import archives as AR
from parcelflow.sources.csv import export_csv as _export_csv, read_csv
from parcelflow.sources.tables import (load_region_seed as _load_seed, read_sale_history,
                                       read_table, table_path)
from parcelflow.sources.target import SalesTable
from parcelflow.sources.yearly import scan_yearly_parquet as _scan_yearly
from parcelflow.sources.yearly import write_yearly_parquet as _write_yearly
from parcelflow.workspace import new_run_dir

# Defaults of the parameterised reports.
GROWTH_START, GROWTH_END, GROWTH_TYPE, GROWTH_TOP = 2001, 2024, "UNIT/APARTMENT", 10
EXPORT_YEAR = 2024
RELOAD_YEAR = 2024
YEARLY_SCAN_YEARS = (2022, 2023)


# ------------------------------------------------------------------ inputs

def _history(spark, d):
    return read_sale_history(spark, d)


def _seed(spark, d):
    return _load_seed(spark, table_path(d, "postcode_regions"))


def _lines(spark, d):
    return read_table(spark, d, "record_lines")


def _archives(spark, d):
    return read_table(spark, d, "sale_archives")


def _staged(spark, d):
    return S.stage_sales(_history(spark, d))


def _staged_once(spark, d):
    """Staged sales written once to the shared folder, for jobs that read some columns repeatedly."""
    path = new_run_dir(spark, "staged")
    _staged(spark, d).write.parquet(path)
    return spark.read.parquet(path)


def _database(run_dir: str) -> str:
    """A database of its own for one run's tables."""
    return re.sub(r"\W", "_", run_dir.rsplit("/", 1)[-1])


def _target(spark, d, run_dir) -> SalesTable:
    """A sales table that starts with the folder's sale history."""
    return SalesTable(spark, f"{_database(run_dir)}.sale_history", f"{run_dir}/tables").ensure(_history(spark, d))


def _scanned(spark, d):
    return R.scan_records(_lines(spark, d))


def _residential(spark, d):
    return R.filter_residential(R.filter_sale_records(_scanned(spark, d)))


def _accepted_parsed(spark, d):
    """union_batches rows: parsed sales of the files a record-file load keeps."""
    parsed, _ = I.record_file_batch(_lines(spark, d))
    return parsed


# ------------------------------------------------------------------ loading

def ingest_archives(spark: SparkSession, d: str) -> DataFrame:
    """Load every yearly archive into the target: expand nested ZIPs, pick one record file per
    base name and year, reject bad files whole, parse, and append rows whose fingerprint is
    new (earliest archive year wins). Writes one Parquet dataset per archive year and the
    rejected-file report.
    """
    run = new_run_dir(spark, "ingest-archives")
    res = I.ingest_archives(spark, _archives(spark, d), _target(spark, d, run), run,
                            yearly_table=f"{_database(run)}.yearly_sales")
    res.rejected.write.parquet(f"{run}/rejected_files")
    return res.inserted


def ingest_record_files(spark: SparkSession, d: str) -> DataFrame:
    """Load loose weekly record files into the target the same way: yearly datasets, rejected
    files, and the new rows appended once.
    """
    run = new_run_dir(spark, "ingest-records")
    res = I.ingest_record_files(spark, _lines(spark, d), _target(spark, d, run), run,
                                yearly_table=f"{_database(run)}.yearly_sales")
    res.rejected.write.parquet(f"{run}/rejected_files")
    return res.inserted


def reload_archive_year(spark: SparkSession, d: str, year: int = RELOAD_YEAR) -> DataFrame:
    """Reload one archive year: replace only that year's Parquet dataset and append its rows
    whose fingerprint is new.
    """
    run = new_run_dir(spark, "reload-archive-year")
    res = I.reload_archive_year(spark, _archives(spark, d), year, _target(spark, d, run), run,
                                yearly_table=f"{_database(run)}.yearly_sales")
    res.rejected.write.parquet(f"{run}/rejected_files")
    return res.inserted


def export_year_csv(spark: SparkSession, d: str, year: int = EXPORT_YEAR) -> DataFrame:
    """Turn one archive year's record files into a headed CSV of lightly parsed residential
    sales; returns the rows read back.
    """
    run = new_run_dir(spark, "export-year-csv")
    one = _archives(spark, d).where(F.col("archive_year") == year)
    parsed, _ = I.archive_batch(spark, one, run, raw=True)
    out = parsed.select(*[f.name for f in RAW_SALE_SCHEMA.fields], "source_year")
    _export_csv(out, f"{run}/csv")
    schema = T.StructType(RAW_SALE_SCHEMA.fields + [T.StructField("source_year", T.IntegerType())])
    return read_csv(spark, f"{run}/csv", schema)


def ensure_sales_table(spark: SparkSession, d: str) -> DataFrame:
    """Create the target's database and empty table when missing and return the target's rows
    (the existing sale history is left untouched).
    """
    run = new_run_dir(spark, "ensure-target")
    return _target(spark, d, run).read()


def merge_insert_only(spark: SparkSession, d: str) -> DataFrame:
    """Insert the parsed sales of all accepted record files as one batch, adding only rows
    whose fingerprint the target lacks (units sharing a fingerprint all stay).
    """
    run = new_run_dir(spark, "merge")
    target = _target(spark, d, run).index_fingerprints()
    scanned = _scanned(spark, d)
    rejected = R.quarantine_files(scanned).select("file_path")
    batch = R.with_fingerprint(R.union_batches(scanned, rejected).select(*SALE_COLUMNS))
    staged_path = f"{run}/new-rows"
    I.merge_insert_only(target.fingerprints(), batch).write.parquet(staged_path)
    inserted = spark.read.parquet(staged_path)
    target.append(inserted)
    return inserted.select(*TARGET_COLUMNS)


def write_yearly_parquet(spark: SparkSession, d: str) -> DataFrame:
    """Write the loaded record files' parsed sales as one Parquet dataset per year and report
    the rows stored per year.
    """
    run = new_run_dir(spark, "yearly")
    return _write_yearly(_accepted_parsed(spark, d), f"{_database(run)}.yearly_sales", f"{run}/tables")


def scan_yearly_parquet(spark: SparkSession, d: str,
                        years: tuple[int, ...] = YEARLY_SCAN_YEARS) -> DataFrame:
    """Read chosen years of the yearly datasets back under the declared schema (other years are
    pruned).
    """
    run = new_run_dir(spark, "yearly-scan")
    table = f"{_database(run)}.yearly_sales"
    _write_yearly(_accepted_parsed(spark, d), table, f"{run}/tables")
    return _scan_yearly(spark, table, list(years))


def export_csv(spark: SparkSession, d: str) -> DataFrame:
    """Write the loaded record files' parsed sales to a headed CSV folder and read it back."""
    run = new_run_dir(spark, "export-csv")
    _export_csv(_accepted_parsed(spark, d).select(*SALE_COLUMNS), f"{run}/csv")
    return read_csv(spark, f"{run}/csv", SALE_SCHEMA)


def load_region_seed(spark: SparkSession, d: str) -> DataFrame:
    """The postcode-to-region lookup with postcodes kept as text, stored as the table region_lookup."""
    return M.materialize(_seed(spark, d), "region_lookup", "table", new_run_dir(spark, "region-lookup"))


# ------------------------------------------------------------ record files

def scan_records(spark: SparkSession, d: str) -> DataFrame:
    """Raw record-file lines as fields, with a flag for lines that are not valid UTF-8."""
    return _scanned(spark, d).select("line_id", "file_path", "line_no", "valid_utf8", "fields")


def filter_sale_records(spark: SparkSession, d: str) -> DataFrame:
    """Only the sale records (record type B)."""
    return R.filter_sale_records(_scanned(spark, d)).select("line_id", "file_path", "line_no",
                                                            "fields")


def filter_residential(spark: SparkSession, d: str) -> DataFrame:
    """Only the sale records describing a residence or vacant land."""
    return _residential(spark, d).select("line_id", "file_path", "line_no", "fields")


def parse_sales(spark: SparkSession, d: str) -> DataFrame:
    """Residential sale records typed into the seventeen sale columns, bad values as NULL."""
    return R.parse_sales(_residential(spark, d), keep=["line_id"])


def parse_sales_raw(spark: SparkSession, d: str) -> DataFrame:
    """Residential sale records with the light profile: raw text, numeric identifier, unrounded
    numbers.
    """
    return R.parse_sales_raw(_residential(spark, d), keep=["line_id"])


def guard_date_range(spark: SparkSession, d: str) -> DataFrame:
    """The three datetimes of each residential record, NULL outside the accepted range."""
    f = F.col("fields")
    unguarded = _residential(spark, d).select(
        "line_id",
        parse_compact_datetime(F.get(f, 4)).alias("processed_datetime"),
        parse_compact_date(F.get(f, 13)).alias("contract_date"),
        parse_compact_date(F.get(f, 14)).alias("settlement_date"))
    return R.guard_date_range(unguarded)


def quarantine_files(spark: SparkSession, d: str) -> DataFrame:
    """Record files to reject whole, with the reason and the offending lines' count and first
    line.
    """
    return R.quarantine_files(_scanned(spark, d))


def quarantine_rows(spark: SparkSession, d: str) -> DataFrame:
    """Offending lines of record files, each with its reason (row-level rejection)."""
    return R.quarantine_rows(_scanned(spark, d)).select("line_id", "file_path", "line_no",
                                                        "reason")


def row_fingerprint(spark: SparkSession, d: str) -> DataFrame:
    """Each parsed sale's fingerprint."""
    return R.with_fingerprint(R.parse_sales(_residential(spark, d), keep=["line_id"])) \
        .select("line_id", "unique_row_id")


def union_batches(spark: SparkSession, d: str) -> DataFrame:
    """Parsed sales of every record file a load keeps, repeats kept."""
    return _accepted_parsed(spark, d)


def ingest_counts(spark: SparkSession, d: str) -> DataFrame:
    """Per source year: data files collected, lost to name collisions, rejected, and records
    saved.
    """
    scanned = R.scan_records(_lines(spark, d))
    files = R.file_table(scanned)
    parsed = R.union_batches(scanned, R.excluded_files(files)).groupBy("source_year").agg(
        F.count(F.lit(1)).alias("records_saved"))
    per_year = files.groupBy("source_year").agg(
        F.count(F.lit(1)).alias("files_collected"),
        F.count_if(~F.col("kept")).alias("files_lost"),
        F.count_if(F.col("kept") & F.col("reason").isNotNull()).alias("files_failed"))
    return per_year.join(parsed, "source_year", "left").select(
        "source_year", "files_collected", "files_lost", "files_failed",
        F.coalesce("records_saved", F.lit(0)).cast("bigint").alias("records_saved"))


# ---------------------------------------------------------------- archives

def expand_archives(spark: SparkSession, d: str) -> DataFrame:
    """Every file inside the yearly archives, nested ZIPs expanded."""
    return AR.expand_archives(_archives(spark, d))


def select_data_files(spark: SparkSession, d: str) -> DataFrame:
    """The record files chosen among archive members, one per base name and year, with
    collision counts.
    """
    return AR.select_data_files(AR.expand_archives(_archives(spark, d)))


# ----------------------------------------------------------------- staging

def stage_sales(spark: SparkSession, d: str) -> DataFrame:
    """Staged sales: re-issues and corrections resolved, text standardised, each property
    classified; also registered as the view staged_sales.
    """
    staged = _staged(spark, d)
    staged.createOrReplaceTempView("staged_sales")
    return staged


def dedup_exact(spark: SparkSession, d: str) -> DataFrame:
    """Target rows with exact re-issues collapsed."""
    return S.dedup_exact(_history(spark, d))


def dedup_latest(spark: SparkSession, d: str) -> DataFrame:
    """The newest version of each sale."""
    return S.dedup_latest(S.dedup_exact(_history(spark, d)))


def standardize_sales(spark: SparkSession, d: str) -> DataFrame:
    """Target rows in the staged layout, row for row."""
    return S.standardize_sales(_history(spark, d))


def classify_property_type(spark: SparkSession, d: str) -> DataFrame:
    """Property type of each target row."""
    h = _history(spark, d)
    return h.select("unique_row_id", "section_no", "street_no", "property_category",
                    property_type(h.section_no, h.street_no, h.property_category)
                    .alias("property_type"))


def classify_property_flag(spark: SparkSession, d: str) -> DataFrame:
    """Category/address conflict flag of each target row."""
    h = _history(spark, d)
    return h.select("unique_row_id", "section_no", "street_no", "property_category",
                    property_type_flag(h.section_no, h.street_no, h.property_category)
                    .alias("property_type_flag"))


# -------------------------------------------------------------- dimensions

def dominant_region(spark: SparkSession, d: str) -> DataFrame:
    """Each postcode's main in-state region."""
    return D.dominant_region(_seed(spark, d))


def distinct_locations(spark: SparkSession, d: str) -> DataFrame:
    """Distinct postcode, suburb and council of staged sales."""
    return D.distinct_locations(_staged(spark, d))


def location_surrogate_key(spark: SparkSession, d: str) -> DataFrame:
    """Distinct locations with their location key."""
    return D.location_key(D.distinct_locations(_staged(spark, d))).select(
        "postcode", "suburb", "lga_code", "location_id")


def _write_table(spark, df, label):
    path = f"{new_run_dir(spark, label)}/table"
    df.write.parquet(path)
    return spark.read.parquet(path)


def build_dim_location(spark: SparkSession, d: str) -> DataFrame:
    """The location dimension, written as a table."""
    return _write_table(spark, D.dim_location(_staged(spark, d), _seed(spark, d)),
                        "dim-location")


def fact_sales(spark: SparkSession, d: str) -> DataFrame:
    """The sales fact table, written as a table."""
    return _write_table(spark, D.fact_sales(_staged(spark, d)), "fact-sales")


def dim_property(spark: SparkSession, d: str) -> DataFrame:
    """The property dimension (latest attributes per identifier), written as a table."""
    return _write_table(spark, D.dim_property(_staged(spark, d)), "dim-property")


def dim_lga(spark: SparkSession, d: str) -> DataFrame:
    """The council dimension with supplied names, written as a table."""
    return _write_table(spark, D.dim_lga(_staged(spark, d), read_table(spark, d, "lga_names")),
                        "dim-lga")


def property_attribute_history(spark: SparkSession, d: str) -> DataFrame:
    """Versioned property attributes with validity periods, written as a table."""
    return _write_table(spark, D.property_attribute_history(_staged(spark, d)),
                        "property-history")


def materialize_models(spark: SparkSession, d: str) -> DataFrame:
    """Staged sales as a view and both dimensions as tables; one row per model with its row
    count.
    """
    run = new_run_dir(spark, "models")
    _, counts = M.materialize_models(spark, _history(spark, d), _seed(spark, d), run)
    return counts


# ----------------------------------------------------------------- quality

def qa_null_profile(spark: SparkSession, d: str) -> DataFrame:
    """One row of null and mismatch counts over staged sales."""
    return Q.qa_null_profile(_staged(spark, d))


def qa_type_distribution(spark: SparkSession, d: str) -> DataFrame:
    """Staged sales per property type."""
    return Q.qa_type_distribution(_staged(spark, d))


def qa_duplicate_keys(spark: SparkSession, d: str) -> DataFrame:
    """Property and contract-date pairs on more than one staged row."""
    return Q.qa_duplicate_keys(_staged(spark, d))


def qa_duplicate_sample(spark: SparkSession, d: str) -> DataFrame:
    """The twenty largest duplicate groups."""
    return Q.qa_duplicate_sample(Q.qa_duplicate_keys(_staged(spark, d)))


def qa_report(spark: SparkSession, d: str) -> DataFrame:
    """The quality report: profile, type distribution and duplicate sample."""
    return Q.qa_report(_staged_once(spark, d))


def classification_conflicts(spark: SparkSession, d: str) -> DataFrame:
    """Staged sales whose category and address disagree, each kind marked."""
    return Q.classification_conflicts(_staged(spark, d))


def check_not_null(spark: SparkSession, d: str) -> DataFrame:
    """Staged rows without a sale price."""
    return Q.check_not_null(_staged(spark, d), "sale_price")


def check_unique(spark: SparkSession, d: str) -> DataFrame:
    """Staged fingerprints on more than one row."""
    return Q.check_unique(_staged(spark, d), "unique_row_id")


def check_accepted_values(spark: SparkSession, d: str) -> DataFrame:
    """Staged property types outside the declared list."""
    return Q.check_accepted_values(_staged(spark, d), "property_type",
                                   Q.DECLARED_PROPERTY_TYPES)


def check_relationships(spark: SparkSession, d: str) -> DataFrame:
    """Location postcodes without a staged sale."""
    staged = _staged_once(spark, d)
    locs = D.dim_location(staged, _seed(spark, d))
    return Q.check_relationships(locs, "postcode", staged, "postcode").select(
        "location_id", "postcode")


def run_data_tests(spark: SparkSession, d: str) -> DataFrame:
    """The eighteen declared data tests with failures and status."""
    staged = _staged_once(spark, d)
    seed = _seed(spark, d)
    return Q.run_data_tests(staged, D.build_dim_dates(spark), D.dim_location(staged, seed), seed)


# --------------------------------------------------------------- analytics

def median_price_trend(spark: SparkSession, d: str) -> DataFrame:
    """Exact median price per year, property type and region."""
    return A.median_price_trend(_staged(spark, d), _seed(spark, d))


def approx_median_price_trend(spark: SparkSession, d: str) -> DataFrame:
    """Approximate median price per year, property type and region (bounded memory per group)."""
    return A.approx_median_price_trend(_staged(spark, d), _seed(spark, d))


def approx_distinct_properties(spark: SparkSession, d: str) -> DataFrame:
    """Estimated distinct properties sold per year."""
    return A.approx_distinct_properties(_staged(spark, d))


def zoning_price_trend(spark: SparkSession, d: str) -> DataFrame:
    """Exact median price per year and zoning."""
    return A.zoning_price_trend(_staged(spark, d))


def suburb_price_growth(spark: SparkSession, d: str) -> DataFrame:
    """Year-on-year change of each suburb's median price and its median change."""
    return A.suburb_price_growth(_staged(spark, d))


def top_growth_suburbs(spark: SparkSession, d: str) -> DataFrame:
    """Top suburbs by unit median-price growth between two years, with their region."""
    return A.top_growth_suburbs(_staged_once(spark, d), _seed(spark, d), GROWTH_START, GROWTH_END,
                                GROWTH_TYPE, GROWTH_TOP)


def growth_leader_regions(spark: SparkSession, d: str) -> DataFrame:
    """How the top-growing suburbs split between regions."""
    return A.growth_leader_regions(top_growth_suburbs(spark, d))


def council_price_trend(spark: SparkSession, d: str) -> DataFrame:
    """Exact median and mean price per year and council, with the council's supplied name."""
    return A.council_price_trend(_staged(spark, d), read_table(spark, d, "lga_names"))


def load_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Files a full load rejects whole, from the loose record files and the archives, with
    the reason; a data team reviews these before re-delivery.
    """
    run = new_run_dir(spark, "load-rejects")
    _, from_lines = I.record_file_batch(_lines(spark, d))
    _, from_archives = I.archive_files(spark, _archives(spark, d), run)
    return (from_lines.select(F.lit("record_files").alias("source"), "file_path",
                              "source_year", "reason")
            .unionByName(from_archives.select(F.lit("archives").alias("source"), "file_path",
                                              "source_year", "reason")))


def sales_volume(spark: SparkSession, d: str) -> DataFrame:
    """Sales per quarter, property type and region."""
    return A.sales_volume(_staged(spark, d), _seed(spark, d))


def seasonal_volume(spark: SparkSession, d: str) -> DataFrame:
    """Sales per calendar month with peak months ranked."""
    return A.seasonal_volume(_staged(spark, d))


def property_type_mix(spark: SparkSession, d: str) -> DataFrame:
    """Count and share of each property type per year and region."""
    return A.property_type_mix(_staged(spark, d), _seed(spark, d))


def flag_prevalence(spark: SparkSession, d: str) -> DataFrame:
    """Count and share of each conflict flag."""
    return A.flag_prevalence(_staged(spark, d))


def region_price_growth(spark: SparkSession, d: str) -> DataFrame:
    """Councils ranked by growth of mean and median price between two years."""
    return A.region_price_growth(_staged(spark, d), "lga_code", GROWTH_START, GROWTH_END)


def repeat_sale_appreciation(spark: SparkSession, d: str) -> DataFrame:
    """Price change between consecutive sales of one property and unit."""
    return A.repeat_sale_appreciation(_staged(spark, d))


def repeat_sales_index(spark: SparkSession, d: str) -> DataFrame:
    """Yearly repeat-sales price index per region."""
    return _rsi(_staged(spark, d), _seed(spark, d))


def price_outliers(spark: SparkSession, d: str) -> DataFrame:
    """Sales priced far from the median of similar sales."""
    return A.price_outliers(_staged_once(spark, d))


def region_market_summary(spark: SparkSession, d: str) -> DataFrame:
    """Yearly market summary per region."""
    return A.region_market_summary(_staged_once(spark, d), _seed(spark, d))


def metro_regional_growth(spark: SparkSession, d: str) -> DataFrame:
    """Yearly median growth of the two in-state regions by property type."""
    return A.metro_regional_growth(_staged(spark, d), _seed(spark, d))


def property_identity_clusters(spark: SparkSession, d: str) -> DataFrame:
    """Address records grouped into property clusters."""
    return _clusters(_staged_once(spark, d))


def comparable_sales(spark: SparkSession, d: str) -> DataFrame:
    """The five latest earlier sales like each sale, as evidence for a valuation."""
    return V.comparable_sales(_staged_once(spark, d))


def estimate_sale_prices(spark: SparkSession, d: str) -> DataFrame:
    """Price estimates for sales since 2020, learnt from all earlier ones."""
    return V.estimate_sale_prices(_staged_once(spark, d))


def sale_corrections(spark: SparkSession, d: str) -> DataFrame:
    """Sales whose price changed after they were first issued, to audit what staging overrides."""
    return AU.sale_corrections(_history(spark, d))


def volume_completeness(spark: SparkSession, d: str) -> DataFrame:
    """Reported and expected sales per contract month, so that recent volumes are read correctly."""
    return AU.volume_completeness(_history(spark, d))


# ------------------------------------------------------------ whole chains

def _load_everything(spark, d, run):
    target = _target(spark, d, run)
    rec = I.ingest_record_files(spark, _lines(spark, d), target, f"{run}/records",
                                yearly_table=f"{_database(run)}.record_sales")
    arc = I.ingest_archives(spark, _archives(spark, d), target, f"{run}/archives",
                            yearly_table=f"{_database(run)}.archive_sales")
    rec.rejected.unionByName(arc.rejected).write.parquet(f"{run}/rejected_files")
    return target, rec, arc


def _refreshed(spark, d, run):
    """Load, stage, store the models and reports; returns the target and the staged rows."""
    target, _, _ = _load_everything(spark, d, run)
    seed = _seed(spark, d)
    staged = M.stage_to_table(target.read(), f"{run}/staged_sales")
    models, _ = M.materialize_models(spark, target.read(), seed, run, staged=staged)
    M.write_reports(models, seed, run)
    return target, staged


def full_refresh(spark: SparkSession, d: str) -> DataFrame:
    """The whole chain: load record files, then archives, stage, build and store the models,
    run the data tests and the quality report; returns the staged rows.
    """
    return _refreshed(spark, d, new_run_dir(spark, "full-refresh"))[1]


def publish_star_schema(spark: SparkSession, d: str) -> DataFrame:
    """The whole chain, then the star schema, target and region lookup as lasting named tables;
    returns each table's size and the fact keys that its dimension lacks.
    """
    run = new_run_dir(spark, "star-schema")
    target, staged = _refreshed(spark, d, run)
    return M.publish_star_schema(staged, target, _seed(spark, d), read_table(spark, d, "lga_names"),
                                 f"{run}/published")


def reconcile_counts(spark: SparkSession, d: str) -> DataFrame:
    """Row counts across the load stages, from raw lines to staged sales, taken during the load."""
    run = new_run_dir(spark, "reconcile")
    target, counts = _target(spark, d, run), I.LoadCounts.new()
    before = target.read().count()
    res = I.ingest_record_files(spark, _lines(spark, d), target, run, counts=counts)
    seen = counts.totals()
    rows = [("lines_read", seen.pop("lines_read")), ("files_rejected", res.rejected.count()), *seen.items(),
            ("target_before", before), ("inserted_rows", res.inserted.count()), ("target_after", target.read().count()),
            ("staged_rows", S.stage_sales(target.read()).count())]
    return spark.createDataFrame(rows, "stage string, rows long")


def incremental_stage_upsert(spark: SparkSession, d: str) -> DataFrame:
    """A stored staged table brought up to date by upserting only the sale keys that newly
    loaded rows touch.
    """
    run = new_run_dir(spark, "incremental")
    target = _target(spark, d, run)
    table = f"{_database(run)}.staged_sales"
    write_staged_table(target.read(), table)
    res = I.ingest_record_files(spark, _lines(spark, d), target, f"{run}/load")
    new = res.inserted.select(*TARGET_COLUMNS)
    return upsert_staged(spark, table, target.read(), new).drop("sale_key", "contract_year")


# --------------------------------------------------------------- streaming

def _line_stream(spark, d):
    """record_lines, one file or a folder of part files, read as a stream in one delivery."""
    from parcelflow.schemas import RECORD_LINE_SCHEMA
    return (spark.readStream.schema(RECORD_LINE_SCHEMA)
            .parquet(f"{table_path(d, 'record_lines')}*"))


def _streamed(spark, d, label, kind):
    """A stream over the record files that has taken in every file."""
    run = new_run_dir(spark, label)
    stream = kind(spark, f"{_database(run)}.arrivals", location=f"{run}/tables")
    start(_line_stream(spark, d), stream, f"{run}/checkpoint").awaitTermination()
    return stream


def stream_record_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Record files loaded continuously as they arrive, in any order; returns the rows that the
    target lacks, as a load of all files at once inserts them.
    """
    stream = _streamed(spark, d, "stream-ingest", RecordStream)
    return stream.new_sales(_history(spark, d))


def stream_weekly_volume(spark: SparkSession, d: str) -> DataFrame:
    """Continuously maintained record counts per processing week and council."""
    return _streamed(spark, d, "stream-weekly", WeeklyVolume).totals()


def stream_load_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Record files that a continuous load rejects, with the reason, to be delivered again."""
    return _streamed(spark, d, "stream-rejects", RecordStream).rejected()

"""Column layouts shared by every stage of the pipeline."""

from __future__ import annotations

from pyspark.sql import types as T

# The seventeen parsed sale columns, in target order (after unique_row_id).
SALE_FIELDS = [
    T.StructField("lga_code", T.StringType()),
    T.StructField("property_id", T.StringType()),
    T.StructField("processed_datetime", T.TimestampNTZType()),
    T.StructField("building_name", T.StringType()),
    T.StructField("section_no", T.StringType()),
    T.StructField("street_no", T.StringType()),
    T.StructField("street_name", T.StringType()),
    T.StructField("locality", T.StringType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("land_area_sqm", T.LongType()),
    T.StructField("area_type", T.StringType()),
    T.StructField("contract_date", T.TimestampNTZType()),
    T.StructField("settlement_date", T.TimestampNTZType()),
    T.StructField("sale_price", T.LongType()),
    T.StructField("zoning", T.StringType()),
    T.StructField("property_category", T.StringType()),
    T.StructField("property_description", T.StringType()),
]
SALE_SCHEMA = T.StructType(SALE_FIELDS)
SALE_COLUMNS = [f.name for f in SALE_FIELDS]

# The sales target: the fingerprint followed by the parsed columns.
TARGET_SCHEMA = T.StructType([T.StructField("unique_row_id", T.StringType())] + SALE_FIELDS)
TARGET_COLUMNS = [f.name for f in TARGET_SCHEMA.fields]

# The light second parse profile keeps raw text and unrounded numbers.
RAW_SALE_SCHEMA = T.StructType([
    T.StructField("lga_code", T.StringType()),
    T.StructField("property_id", T.LongType()),
    T.StructField("processed_datetime", T.TimestampNTZType()),
    T.StructField("building_name", T.StringType()),
    T.StructField("section_no", T.StringType()),
    T.StructField("street_no", T.StringType()),
    T.StructField("street_name", T.StringType()),
    T.StructField("locality", T.StringType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("land_area_sqm", T.DoubleType()),
    T.StructField("area_type", T.StringType()),
    T.StructField("contract_date", T.TimestampNTZType()),
    T.StructField("settlement_date", T.TimestampNTZType()),
    T.StructField("sale_price", T.DoubleType()),
    T.StructField("zoning", T.StringType()),
    T.StructField("property_category", T.StringType()),
    T.StructField("property_description", T.StringType()),
])
RAW_SALE_COLUMNS = [f.name for f in RAW_SALE_SCHEMA.fields]

# Staged sales: deduplicated, standardised and classified.
STAGED_COLUMNS = [
    "unique_row_id", "lga_code", "property_id", "processed_datetime", "contract_date",
    "settlement_date", "building_name", "unit_number", "street_number", "street_name",
    "suburb", "postcode", "land_area_sqm", "area_type", "zoning", "sale_price",
    "property_category", "property_description", "property_type", "property_type_flag",
]

# The postcode-to-region lookup, postcode kept as text.
REGION_SEED_SCHEMA = T.StructType([
    T.StructField("postcode", T.StringType()),
    T.StructField("gccsa_code_2021", T.StringType()),
    T.StructField("gccsa_name_2021", T.StringType()),
    T.StructField("ratio_from_to", T.DoubleType()),
    T.StructField("indiv_to_region_qlty_indicator", T.StringType()),
    T.StructField("overall_quality_indicator", T.StringType()),
    T.StructField("bmos_null_flag", T.StringType()),
])

# One raw line of a record file, as stored in the loose-file line table.
RECORD_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_year", T.IntegerType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.BinaryType()),
])

# Key of an exact re-issue (all raw values equal) and of one sale (corrections
# to street name and price replace the earlier version).
EXACT_KEYS = ["property_id", "section_no", "street_no", "street_name", "locality",
              "contract_date", "settlement_date", "sale_price"]
SALE_KEYS = ["property_id", "section_no", "street_no", "locality", "contract_date",
             "settlement_date"]

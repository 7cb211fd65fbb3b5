"""Declared schemas of the input tables and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


INDUSTRY_LINES = _s(
    ("line_id", LongType()),
    ("industry_name", StringType()),
    ("indent_level", IntegerType()),
    ("is_private", BooleanType()),
    ("plot_level", StringType()),
)

LINE_CODES = _s(
    ("bea_line_id", LongType()),
    ("bea_industry_name", StringType()),
    ("ces_industry_code", StringType()),
    ("plot_level", StringType()),
    ("aggregation", StringType()),
    ("notes", StringType()),
)

MAPPING_DOCS = _s(
    ("doc_id", LongType()),
    ("path", StringType()),
    ("modified_at", TimestampType()),
    ("content", BinaryType()),
)

INDEX_HISTORY = _s(
    ("line_id", LongType()),
    ("period", StringType()),
    ("metric", StringType()),
    ("value", DoubleType()),
    ("loaded_at", TimestampType()),
)

SERIES_HISTORY = _s(
    ("series_id", StringType()),
    ("year", IntegerType()),
    ("period", StringType()),
    ("period_month", StringType()),
    ("value", DoubleType()),
    ("fetched_at", TimestampType()),
)

INDEX_RESPONSES = _s(
    ("response_id", LongType()),
    ("table_id", IntegerType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

SERIES_RESPONSES = _s(
    ("response_id", LongType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

SHEET_FILES = _s(("path", StringType()), ("content", StringType()))

EVENT_PERIODS = _s(
    ("event", StringType()),
    ("start_period", StringType()),
    ("end_period", StringType()),
)

INPUT_SCHEMAS = {
    "industry_lines": INDUSTRY_LINES,
    "line_codes": LINE_CODES,
    "mapping_docs": MAPPING_DOCS,
    "index_history": INDEX_HISTORY,
    "series_history": SERIES_HISTORY,
    "index_responses": INDEX_RESPONSES,
    "series_responses": SERIES_RESPONSES,
    "sheet_files": SHEET_FILES,
    "event_periods": EVENT_PERIODS,
}

# Stored industry dimension: the registry plus the source tag.
INDUSTRIES = _s(
    ("source", StringType()),
    ("line_id", LongType()),
    ("industry_name", StringType()),
    ("indent_level", IntegerType()),
    ("is_private", BooleanType()),
    ("plot_level", StringType()),
)

INDEX_LEVELS = _s(
    ("line_id", LongType()),
    ("period", StringType()),
    ("metric", StringType()),
    ("value", DoubleType()),
    ("updated_at", TimestampType()),
)

RAW_SERIES = _s(
    ("series_id", StringType()),
    ("year", IntegerType()),
    ("period", StringType()),
    ("period_month", StringType()),
    ("value", DoubleType()),
    ("fetched_at", TimestampType()),
)

ENDPOINT_PANEL = _s(
    ("line_id", LongType()),
    ("industry_name", StringType()),
    ("indent_level", IntegerType()),
    ("is_private", BooleanType()),
    ("period_start", StringType()),
    ("period_end", StringType()),
    ("quantity_growth", DoubleType()),
    ("price_growth", DoubleType()),
    ("qp_ratio", DoubleType()),
    ("qp_sign_case", StringType()),
)

MANIFEST = _s(
    ("profile", StringType()),
    ("dataset", StringType()),
    ("rows", LongType()),
    ("period_start", StringType()),
    ("period_end", StringType()),
    ("excluded_line_ids", ArrayType(LongType())),
    ("exported_at", TimestampType()),
)

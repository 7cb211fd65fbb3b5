"""Landed responses of the index and series services, parsed with declared body schemas.

Bodies are JSON text. Parsing happens JVM-side with ``from_json``; the shape that varies
(``Results`` as an object or a list) is read as raw text first and parsed a second time by
its leading character, so no Python touches a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from panelcraft.functions import clean_name, month_label, plain_number
from panelcraft.sources.tables import spread_scan

# Index service: the varying part stays text until its shape is known.
_INDEX_ENVELOPE = StructType([
    StructField("BEAAPI", StructType([StructField("Results", StringType())])),
])
_INDEX_RECORD = StructType([
    StructField("Year", StringType()),
    StructField("Quarter", StringType()),
    StructField("IndustrYDescription", StringType()),
    StructField("DataValue", StringType()),
])
_INDEX_RESULT = StructType([
    StructField("Error", StructType([
        StructField("APIErrorCode", StringType()),
        StructField("APIErrorDescription", StringType()),
    ])),
    StructField("Data", ArrayType(_INDEX_RECORD)),
])

# Series service.
_SERIES_POINT = StructType([
    StructField("year", StringType()),
    StructField("period", StringType()),
    StructField("value", StringType()),
])
_SERIES_BODY = StructType([
    StructField("status", StringType()),
    StructField("message", ArrayType(StringType())),
    StructField("Results", StructType([
        StructField("series", ArrayType(StructType([
            StructField("seriesID", StringType()),
            StructField("data", ArrayType(_SERIES_POINT)),
        ]))),
    ])),
])

# Table ids of the index service and the level each one carries.
INDEX_TABLE_METRICS = {8: "quantity_index", 11: "price_index"}

# Quarter spellings in index responses: Roman numerals, Q-prefixed or bare digits.
QUARTER_SPELLINGS = {
    "I": 1, "II": 2, "III": 3, "IV": 4,
    "Q1": 1, "Q2": 2, "Q3": 3, "Q4": 4,
    "1": 1, "2": 2, "3": 3, "4": 4,
}


def _with_parsed(responses: DataFrame, name: str, parsed: Column) -> DataFrame:
    """``responses`` with a column of parsed bodies, each parsed once.

    Spark copies the expression of a plain column into every filter on it, below the spread of the
    rows, and would parse each body again for each condition. Conditions on a generated row read it.
    """
    return responses.select("*", F.explode_outer(F.array(parsed)).alias(name))


def _parsed_index(responses: DataFrame) -> DataFrame:
    responses = spread_scan(responses)
    raw = F.from_json("body", _INDEX_ENVELOPE).getField("BEAAPI").getField("Results")
    text = F.trim(F.col("_results"))
    result = (
        F.when(text.startswith("["), F.from_json(text, ArrayType(_INDEX_RESULT)).getItem(0))
        .otherwise(F.from_json(text, _INDEX_RESULT))
    )
    return _with_parsed(responses.withColumn("_results", raw), "_res", result).drop("_results")


def index_response_errors(responses: DataFrame) -> DataFrame:
    """Quarantine: error envelopes with their error description, and bodies without results.

    The latter, malformed and empty bodies, have the code ``unreadable``.
    """
    failed = F.col("_res.Error").isNotNull()
    p = _parsed_index(responses).where(failed | F.col("_res.Data").isNull())
    return p.select(
        "response_id", "table_id", "fetched_at",
        F.when(failed, F.col("_res.Error.APIErrorCode")).otherwise("unreadable").alias("error_code"),
        F.when(failed, F.col("_res.Error.APIErrorDescription")).otherwise("no results in the body").alias("error_description"),
    )


def index_response_records(responses: DataFrame) -> DataFrame:
    """Data records of the non-error responses as (industry name, period, metric, value)."""
    metric = F.element_at(
        F.create_map(*[x for k, v in INDEX_TABLE_METRICS.items() for x in (F.lit(k), F.lit(v))]),
        F.col("table_id"),
    )
    qmap = F.create_map(*[x for k, v in QUARTER_SPELLINGS.items() for x in (F.lit(k), F.lit(v))])
    p = (
        _parsed_index(responses)
        .where(F.col("_res.Error").isNull())
        .withColumn("metric", metric)
        .where(F.col("metric").isNotNull())
        .select("response_id", "fetched_at", "metric", F.explode("_res.Data").alias("r"))
    )
    q = F.element_at(qmap, F.upper(F.trim(F.col("r.Quarter"))))
    year = F.trim(F.col("r.Year"))
    period = F.when(year.rlike("^[0-9]{4}$") & q.isNotNull(), F.format_string("%s-Q%d", year, q))
    return p.select(
        clean_name(F.col("r.IndustrYDescription")).alias("industry_name"),
        period.alias("period"),
        "metric",
        plain_number(F.col("r.DataValue")).alias("value"),
        "response_id",
        "fetched_at",
    )


def load_index_responses(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Typed long level rows of landed index responses, names resolved to registry lines.

    One row per record and registry line of that exact name; unmatched names and NULL values
    are dropped, copies stay.
    """
    recs = index_response_records(responses).where(
        F.col("value").isNotNull() & F.col("period").isNotNull()
    )
    reg = registry.select("line_id", "industry_name").where(F.col("industry_name").isNotNull())
    return recs.join(reg, "industry_name").select(
        "line_id", "period", "metric", "value", "response_id", "fetched_at"
    )


def unmatched_index_names(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Report: names in landed records that match no registry line, with record counts."""
    recs = index_response_records(responses)
    reg = registry.select("industry_name")
    return (
        recs.join(reg, "industry_name", "left_anti")
        .groupBy("industry_name")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("response_id").alias("responses"))
    )


def _parsed_series(responses: DataFrame) -> DataFrame:
    return _with_parsed(spread_scan(responses), "_b", F.from_json("body", _SERIES_BODY))


def series_response_errors(responses: DataFrame) -> DataFrame:
    """Quarantine: responses whose status is not REQUEST_SUCCEEDED, with their messages."""
    p = _parsed_series(responses)
    ok = F.coalesce(F.col("_b.status") == "REQUEST_SUCCEEDED", F.lit(False))
    return p.where(~ok).select(
        "response_id", "fetched_at",
        F.col("_b.status").alias("status"),
        F.col("_b.message").alias("messages"),
    )


def load_series_responses(responses: DataFrame) -> DataFrame:
    """Raw monthly series rows of the succeeded series responses (M01..M12 only)."""
    p = _parsed_series(responses).where(F.col("_b.status") == "REQUEST_SUCCEEDED")
    s = p.select("response_id", "fetched_at", F.explode("_b.Results.series").alias("s"))
    d = s.select(
        "response_id", "fetched_at",
        F.col("s.seriesID").alias("series_id"),
        F.explode("s.data").alias("d"),
    )
    period = F.col("d.period")
    year = F.trim(F.col("d.year")).try_cast("int")
    month = F.substring(period, 2, 2).cast("int")
    return (
        d.where(period.rlike("^M(0[1-9]|1[0-2])$") & year.isNotNull())
        .select(
            "series_id",
            year.alias("year"),
            period.alias("period"),
            month_label(year, month).alias("period_month"),
            plain_number(F.col("d.value"), strip_commas=False).alias("value"),
            "response_id",
            "fetched_at",
        )
    )

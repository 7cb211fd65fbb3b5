"""Wide exports and mapping documents: small hand-written files and the rows they hold."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

import pandas as pd
import pytest

from panelcraft.plans import jobs

QUARTERLY = "\r\n".join([
    "﻿Line,,2024,,Line,,2024",  # shorter than the row of quarters
    ",,Q1,Q2,,,Q1,Q2",
    '1,Farms,"1,000.5",(D),1,Farms,99.5,100',
    "3,    Federal  government,7,,3,    Federal  government,N/A,8",
    ",,,",
    "Source: made up for the test",
])
MONTHLY = "\n".join([
    "Line,,2024,,Line,,2024,,Line,,2024",
    ",,Jan,FEB (P),,,January,Feb,,,Jan,Feb",
    "1,Farms,10,11,1,Farms,20,n/a,1,Farms,30,31",
    "Line,Change in employment,2024",
    "1,Farms,5,5",
])


def docx(*paragraphs: list[str]) -> bytes:
    """A document whose paragraphs consist of the given runs."""
    runs = lambda p: "".join(f"<w:r><w:t>{escape(r)}</w:t></w:r>" for r in p)
    table = "<w:tbl><w:tr><w:tc><w:p><w:r><w:t>In a table - 77000000</w:t></w:r></w:p></w:tc></w:tr></w:tbl>"
    body = table + "".join(f"<w:p>{runs(p)}</w:p>" for p in paragraphs)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("word/document.xml", '<w:document xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main">'
                                        f"<w:body>{body}</w:body></w:document>")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    at = tmp_path_factory.mktemp("sources")
    pd.DataFrame({"path": ["exports/quarterly/a.csv", "exports/monthly/b.csv"], "content": [QUARTERLY, MONTHLY]}).to_parquet(
        at / "sheet_files.parquet")
    pd.DataFrame({"line_id": [1, 2], "industry_name": ["Farms", "Mining, oil"], "indent_level": pd.array([4, 8], "int32"),
                  "is_private": [True, True], "plot_level": ["sector", None]}).to_parquet(at / "industry_lines.parquet")
    good = docx(["CES codes and sectors"], ["Farms - 111", "00000, 11200000*"], [" "], ["Mining & oil: 21000000"],
                ["Question: is 99999999 a code?"], ["Farms can't split 88888888"], ["Caves – 98000000"],
                ["Main industries"], ["Farms - 42000000"])
    pd.DataFrame({"doc_id": [1, 2], "path": ["a.docx", "broken.docx"], "content": [good, b"no archive"],
                  "modified_at": pd.Series([pd.Timestamp("2025-01-01")] * 2, dtype="datetime64[us]")}).to_parquet(
        at / "mapping_docs.parquet")
    return str(at)


def rows(df, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_quarterly_values_past_the_end_of_the_first_header_row(spark, folder):
    got = rows(jobs.load_quarterly_sheets(spark, folder), "line_id", "period", "metric", "value")
    assert got == [(1, "2024-Q1", "price_index", 99.5), (1, "2024-Q1", "quantity_index", 1000.5),
                   (1, "2024-Q2", "price_index", 100.0), (3, "2024-Q1", "quantity_index", 7.0),
                   (3, "2024-Q2", "price_index", 8.0)]


def test_monthly_values_end_before_the_second_table(spark, folder):
    got = rows(jobs.load_monthly_sheets(spark, folder), "line_id", "period_month", "metric", "value")
    assert got == [(1, "2024-01", "avg_hourly_earnings", 20.0), (1, "2024-01", "avg_weekly_earnings", 30.0),
                   (1, "2024-01", "employment_thousands", 10.0), (1, "2024-02", "avg_weekly_earnings", 31.0),
                   (1, "2024-02", "employment_thousands", 11.0)]


def test_industries_of_both_exports(spark, folder):
    got = rows(jobs.industry_dimension(spark, folder), "source", "line_id", "industry_name", "indent_level", "is_private")
    assert got == [("BEA", 1, "Farms", 0, True), ("BEA", 3, "Federal government", 4, False), ("BLS", 1, "Farms", 0, True)]


def test_registry_values_replace_those_of_the_exports(spark, folder):
    got = rows(jobs.industries_by_source(spark, folder), "source", "line_id", "indent_level", "plot_level")
    assert got == [("BEA", 1, 4, "sector"), ("BEA", 3, 4, None), ("BLS", 1, 4, "sector")]


def test_paragraphs_join_runs_and_skip_blank_ones(spark, folder):
    got = rows(jobs.extract_mapping_paragraphs(spark, folder), "para_no", "text")
    assert got[:3] == [(1, "CES codes and sectors"), (2, "Farms - 11100000, 11200000*"), (3, "Mining & oil: 21000000")]
    assert len(got) == 8


def test_code_mappings(spark, folder):
    got = rows(jobs.extract_code_mappings(spark, folder), "label_key", "code", "flagged")
    assert got == [("caves", "98000000", False), ("farms", "11100000", False), ("farms", "11200000", True),
                   ("miningoil", "21000000", False)]


def test_crosswalk_and_its_unmatched_labels(spark, folder):
    got = rows(jobs.rebuild_crosswalk(spark, folder), "bea_line_id", "ces_industry_code", "plot_level", "aggregation", "notes")
    assert got == [(1, "11100000", "sector", "multi", None), (1, "11200000", "sector", "multi", "docx_flagged_split"),
                   (2, "21000000", None, "direct", None)]
    assert rows(jobs.unmatched_crosswalk_labels(spark, folder), "label_key", "codes") == [("caves", ["98000000"])]

"""Tables that one job stores and a later one reads, and reruns after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelcraft.operators import segments
from panelcraft.plans import jobs
from panelcraft.plans.panels import Panels
from panelcraft.plans.refresh import _stage
from panelcraft.sources import responses
from panelcraft.sources.tables import latest_location, mark_complete, stored_name
from tests.conftest import assert_same_rows


def test_read_snapshot_reads_the_newest_complete_export(spark):
    folder, name = "/made-up/folder", stored_name("snapshots", "/made-up/folder/")
    schema = jobs.ENDPOINT_PANEL
    row = lambda i: spark.createDataFrame([(i, *[None] * (len(schema) - 1))], schema)
    for i, complete in ((1, True), (2, True), (3, False)):
        root = jobs.fresh_location(spark, name)
        row(i).write.parquet(f"{root}/full/bea_growth_endpoint")
        if complete:
            mark_complete(spark, root)
    assert [r["line_id"] for r in jobs.read_snapshot(spark, folder, "full").collect()] == [2]
    assert jobs.read_snapshot(spark, folder, "no such profile").count() == 0


def test_labor_panel_can_use_the_rebuilt_crosswalk(spark, small, tmp_path):
    with pytest.raises(LookupError):
        Panels(spark, str(tmp_path), rebuilt_crosswalk=True).crosswalk
    rebuilt = jobs.rebuild_crosswalk(spark, small)
    stored = spark.read.parquet(latest_location(spark, stored_name("crosswalk", small)) + "/line_codes")
    assert_same_rows(stored.toPandas(), rebuilt.toPandas())
    lines = {r[0] for r in jobs.build_labor_panel(spark, small, rebuilt_crosswalk=True).select("line_id").collect()}
    assert lines and lines <= {r[0] for r in rebuilt.select("bea_line_id").collect()}


def test_a_stage_is_written_once_and_a_stopped_attempt_is_passed_over(spark, tmp_path):
    path = str(tmp_path / "stage")
    (tmp_path / "stage" / "stopped").mkdir(parents=True)  # no _SUCCESS
    first, second = (spark.createDataFrame([(i,)], "x int") for i in (1, 2))
    assert _stage(spark, first, path).first()[0] == 1
    assert _stage(spark, second, path).first()[0] == 1


def test_malformed_index_bodies_are_quarantined(spark):
    # Made-up response bodies.
    bodies = ['{"BEAAPI": {"Results": {"Error": {"APIErrorCode": "4", "APIErrorDescription": "bad year"}}}}',
              '{"BEAAPI": {"Results": {"Data": []}}}', '{"BEAAPI": {"Resul', "", None]
    df = spark.createDataFrame([(i, "1", b) for i, b in enumerate(bodies)], "response_id long, table_id string, body string")
    found = responses.index_response_errors(df.withColumn("fetched_at", F.current_timestamp())).collect()
    assert {r["response_id"]: r["error_code"] for r in found} == {0: "4", 2: "unreadable", 3: "unreadable", 4: "unreadable"}


@pytest.mark.parametrize("n", [1, 2, 3])
def test_few_lines_are_evaluated_too(spark, n):
    rows = [(i, f"industry {i}", "price" if i % 2 else "quantity", *[float(i + j) for j in range(len(segments.Z_FEATURES))])
            for i in range(n)]
    columns = ", ".join(f"{c} double" for c in segments.Z_FEATURES)
    data = spark.createDataFrame(rows, f"line_id bigint, industry_name string, growth_regime string, {columns}")
    split = segments.stratified_split(data)
    predicted, importances = segments.classify_regimes(data.drop("growth_regime"), split, trees=3)
    assert predicted.count() == (1 if n > 1 else 0)
    assert importances.count() == (len(segments.Z_FEATURES) if n > 1 else 0)

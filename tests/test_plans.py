"""Physical plans: pruning, pushdown, map-side limits and no Python in the hot path."""

import re

from shiprisk.plans import analysis, ingest, scoring, validation

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_correlations_scan_each_input_once_without_python(spark, small_dir, capsys):
    plan = _plan(validation.feature_correlations(spark, small_dir), capsys)
    assert not any(node in plan for node in PYTHON_NODES)
    assert len(re.findall(r"Scan parquet .*\n.*\n.*\n.*shipments\.parquet", plan)) <= 1


def test_fact_reads_only_needed_shipment_columns(spark, small_dir, capsys):
    plan = _plan(scoring.risk_labels(spark, small_dir), capsys)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    shipment_schema = [s for s in schemas if "shipment_id" in s]
    assert shipment_schema and all("ingested_at" not in s for s in shipment_schema)
    assert not any(node in plan for node in PYTHON_NODES)


def test_latest_version_is_limited_before_the_shuffle(spark, small_dir, capsys):
    plan = _plan(analysis.route_delay_summary(spark, small_dir), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_trailing_window_filter_reaches_the_scan(spark, small_dir, capsys):
    plan = _plan(ingest.shipments_trailing_window(spark, small_dir), capsys)
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("event_timestamp" in p for p in pushed)

"""Plan properties: expression-only jobs run without Python, lookups broadcast, filters reach the scan."""

import pytest

from sluice.plans import cdc, delivery, flows, logs, tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    logs.hourly_in, logs.hourly_out, logs.split_rejects, logs.regex_tag, logs.folder_lines_to_json_files,
    logs.device_errors_hourly, logs.parse_time, logs.unescape_unicode, logs.gbk_files_to_doris,
    flows.netflow_fixed_to_elastic, flows.flows_per_exporter_hourly, cdc.cdc_row_images, cdc.coerce_columns,
    tables.table_counts, delivery.vendor_hourly_delivery,
], ids=lambda f: f.__name__)
def test_no_python_stage(spark, sf_tiny, job):
    plan = _plan(job(spark, sf_tiny))
    for op in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert op not in plan


def test_enrichment_broadcasts_the_device_table(spark, sf_tiny):
    plan = _plan(logs.vendor_enrich(spark, sf_tiny))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_job_filters_reach_the_scan(spark, sf_tiny):
    plan = _plan(logs.to_delimited_hive(spark, sf_tiny))
    assert "PushedFilters: [IsNotNull(job), EqualTo(job,web-access)]" in plan


def test_scan_reads_only_needed_columns(spark, sf_tiny):
    plan = _plan(logs.hourly_in(spark, sf_tiny))
    assert "ReadSchema: struct<job:string,collected_at:timestamp>" in plan

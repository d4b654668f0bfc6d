"""Jobs compared with independent SQL statements of their results, run by DuckDB."""

import os

import pytest

from sql_check import assert_same
from sluice.plans import cdc, logs, reports, tables

CASES = [
    (logs.hourly_in, logs.RECORDS_READ_PER_JOB_HOUR_SQL, ["log_lines"]),
    (logs.split_rejects, logs.LINE_OUTCOMES_SQL, ["log_lines"]),
    (logs.regex_tag, logs.LINE_FLAGS_SQL, ["log_lines"]),
    (logs.regex_discard, logs.DEBUG_DISCARDS_SQL, ["log_lines"]),
    (logs.hourly_out, logs.DELIVERED_PER_JOB_SINK_HOUR_SQL, ["log_lines"]),
    (logs.device_errors_hourly, logs.ERRORS_PER_HOUR_VENDOR_SQL, ["log_lines", "devices"]),
    (logs.vendor_enrich, logs.DEVICE_ATTRIBUTES_PER_LINE_SQL, ["log_lines", "devices"]),
    (logs.range_slice, logs.LINES_IN_TIME_OR_KEY_RANGE_SQL, ["log_lines"]),
    (logs.label_records, logs.LABELS_PER_LINE_SQL, ["log_lines"]),
    (logs.socket_syslog_to_rolling_files, logs.SOCKET_LINES_SQL, ["payloads"]),
    (logs.map_columns, logs.MAPPED_AUDIT_ROWS_SQL, ["log_lines"]),
    (logs.to_delimited_hive, logs.DELIMITED_ACCESS_ROWS_SQL, ["log_lines"]),
    (logs.write_hive_text_table, logs.SYSLOG_TEXT_TABLE_ROWS_SQL, ["log_lines"]),
    (cdc.cdc_row_images, cdc.ROW_IMAGES_SQL, ["cdc_entries"]),
    (cdc.coerce_columns, cdc.TYPED_ORDER_IMAGES_SQL, ["cdc_entries"]),
    (tables.table_counts, tables.TABLE_COUNTS_SQL, ["orders", "customer", "supplier", "part", "nation", "region"]),
    (tables.ordinal_page, tables.ORDINAL_PAGE_SQL, ["orders"]),
    (tables.run_totals, tables.READ_AND_SENT_PER_JOB_SQL, ["collector_reports"]),
    (tables.mssql_uuid, tables.UUID_TEXT_PER_DATAGRAM_SQL, ["datagrams"]),
    (reports.device_heartbeat, reports.DEVICE_HEARTBEAT_SQL, ["log_lines", "devices"]),
    (reports.delivery_loss_daily, reports.DELIVERY_LOSS_SQL, ["collector_reports"]),
    (reports.web_access_errors_hourly, reports.WEB_ACCESS_ERRORS_SQL, ["log_lines"]),
    (reports.interface_traffic_rates, reports.INTERFACE_TRAFFIC_SQL, ["varbinds"]),
    (reports.interface_billing_monthly, reports.INTERFACE_BILLING_SQL, ["varbinds"]),
    (cdc.shop_changes_to_kafka, cdc.FORWARDED_CHANGES_SQL, ["cdc_entries"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,tables_used", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql, tables_used):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), sql, data_dir, tables_used)

"""Every job that SQL can state is compared with DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import diff, duckdb_rows, spark_rows
from tidemark.plans import callback_jobs, ops_jobs, partial_jobs, point_jobs, topic_jobs

BATCH_CASES = [
    ("topic_source", topic_jobs.topic_source, topic_jobs.RECORDS_ONCE_SQL),
    ("consumer_group_lag", ops_jobs.consumer_group_lag, ops_jobs.CONSUMER_LAG_SQL),
    ("consumer_group_resume_offsets", ops_jobs.consumer_group_resume_offsets, ops_jobs.STARTING_OFFSETS_SQL),
    ("encode_metrics", point_jobs.encode_metrics, point_jobs.WIRE_JSON_SQL),
    ("event_time", point_jobs.event_time, point_jobs.EVENT_TIME_SQL),
    ("tumbling_window", point_jobs.tumbling_window, point_jobs.TUMBLING_WINDOW_SQL),
    ("key_by_name", point_jobs.key_by_name, point_jobs.COUNT_PER_NAME_SQL),
    ("window_sum_count", point_jobs.window_sum_count, point_jobs.SUM_COUNT_PER_WINDOW_SQL),
    ("window_reduce", point_jobs.window_reduce, point_jobs.LAST_ARRIVED_PER_WINDOW_SQL),
    ("window_reduce_wrap32", point_jobs.window_reduce_wrap32, point_jobs.LAST_ARRIVED_WRAPPED_PER_WINDOW_SQL),
    ("window_process_sum", point_jobs.window_process_sum, point_jobs.ZERO_TIME_SUM_PER_WINDOW_SQL),
    ("window_concat", point_jobs.window_concat, point_jobs.NAMES_JOINED_PER_WINDOW_SQL),
    ("results_to_json", point_jobs.results_to_json, point_jobs.WINDOW_RESULT_JSON_SQL),
    ("merge_partials", partial_jobs.merge_partials, partial_jobs.MERGED_PARTIALS_SQL),
    ("upsert_window_totals", partial_jobs.upsert_window_totals, partial_jobs.LATEST_PARTIALS_MERGED_SQL),
    ("udf_map", callback_jobs.udf_map, callback_jobs.NAME_PER_RECORD_SQL),
    ("udf_filter", callback_jobs.udf_filter, callback_jobs.VALUE_ABOVE_7_SQL),
    ("udtf_flat_map", callback_jobs.udtf_flat_map, callback_jobs.COPIES_BY_VALUE_SQL),
    ("udaf_reduce", callback_jobs.udaf_reduce, point_jobs.LAST_ARRIVED_PER_WINDOW_SQL),
    ("udtf_process_window", callback_jobs.udtf_process_window, point_jobs.ZERO_TIME_SUM_PER_WINDOW_SQL),
    ("watermark_progress", ops_jobs.watermark_progress, ops_jobs.WATERMARK_PER_MINUTE_SQL),
    ("drop_late", ops_jobs.drop_late, ops_jobs.LATE_RECORDS_SQL),
    ("late_data_impact", ops_jobs.late_data_impact, ops_jobs.LATE_LOSS_PER_WINDOW_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", BATCH_CASES, ids=[c[0] for c in BATCH_CASES])
def test_matches_duckdb(spark, data_root, folder, name, job, sql):
    tables = os.path.join(data_root, folder)
    got = spark_rows(job(spark, tables))
    want = duckdb_rows(sql, tables)
    assert got == want, diff(got, want)

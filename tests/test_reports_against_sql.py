"""Compare every built-in report that can be expressed in SQL against DuckDB."""

import pytest

from tallymill.queries import (
    cells,
    cells_sql,
    spend,
    spend_sql,
    students,
    students_sql,
    tables,
    tables_sql,
    text,
    text_sql,
    traffic,
    traffic_sql,
    trees,
    trees_sql,
    warehouse,
    warehouse_sql,
)
from tests.support import assert_matches_sql

SQL_BY_REPORT = {
    traffic.flow_sum_by_key: traffic_sql.PHONE_TOTALS,
    traffic.traffic_records_ingest: traffic_sql.LINE_STATUSES,
    traffic.traffic_file_quality: traffic_sql.FILE_QUALITY,
    traffic.traffic_daily_usage: traffic_sql.DAILY_USAGE,
    traffic.traffic_top_phones: traffic_sql.TOP_PHONES,
    traffic.traffic_peak_windows: traffic_sql.PEAK_WINDOWS,
    students.student_name_lookup: students_sql.NAMES_FOR_REQUESTS,
    students.name_lookup_misses: students_sql.UNMATCHED_IDS,
    students.student_table_load: students_sql.LOADED_CELLS,
    students.student_upload_cells: students_sql.UPLOAD_CELLS,
    students.student_upload_checks: students_sql.UPLOAD_CHECKS,
    students.student_directory_refresh: students_sql.REFRESHED_DIRECTORY,
    cells.student_directory_reconcile: cells_sql.RECONCILED_IDS,
    cells.class_score_report: cells_sql.CLASS_SCORES,
    cells.score_imputation_model: cells_sql.PREDICTED_SCORES,
    cells.cells_scan: cells_sql.SCANNED_CELLS,
    cells.cells_multi_get: cells_sql.PROGRAMMING_CELLS_BY_STUDENT,
    cells.cells_delete_rows: cells_sql.DELETE_EFFECTS,
    cells.cells_wide_rows: cells_sql.STUDENT_RECORDS,
    cells.cells_upload_merge: cells_sql.CELLS_WITH_UPLOADS,
    cells.cells_changes_since: cells_sql.CHANGED_CELLS,
    cells.cells_log_compaction: cells_sql.COMPACTED_LOG,
    text.term_file_counts: text_sql.TERM_COUNTS,
    text.index_posting_pages: text_sql.POSTING_PAGES,
    text.inverted_index_update: text_sql.UPDATED_POSTINGS,
    text.index_search_all_words: text_sql.FILES_WITH_ALL_WORDS,
    text.index_search_ranked: text_sql.RANKED_FILES,
    text.index_phrase_search: text_sql.PHRASE_MATCHES,
    text.index_file_keywords: text_sql.FILE_KEYWORDS,
    text.filler_roundtrip: text_sql.ROUNDTRIP_LINES,
    text.filler_format_audit: text_sql.FILLER_AUDIT,
    trees.tree_copy_plan: trees_sql.COPY_PLAN,
    trees.tree_disk_usage: trees_sql.DISK_USAGE,
    trees.tree_diff: trees_sql.TREE_DIFFERENCES,
    warehouse.directory_file_stats: warehouse_sql.DIRECTORY_STATS,
    warehouse.compact_request_checks: warehouse_sql.REQUEST_STATUSES,
    warehouse.compact_groups_by_size: warehouse_sql.GROUPS_BY_SIZE,
    warehouse.compact_file_allocation: warehouse_sql.FILE_ALLOCATIONS,
    warehouse.compact_groups_by_count: warehouse_sql.GROUPS_BY_COUNT,
    warehouse.compact_warehouse_plan: warehouse_sql.PLANNED_OUTPUTS,
    warehouse.small_file_hotspots: warehouse_sql.HOTSPOTS,
    tables.table_lifecycle: tables_sql.LIFECYCLE_STATES,
    tables.directory_export: tables_sql.EXPORT_METRICS,
    tables.script_transform: tables_sql.TOTALS_BY_DIRECTION,
    cells.cells_backup_restore: cells_sql.RESTORED_CELLS,
    cells.cells_table_drop: cells_sql.TABLE_DROP_STATES,
    text.filler_table_append: text_sql.LINES_AFTER_APPEND,
    spend.spend_sliding_average: spend_sql.SLIDING_AVERAGES,
    spend.spend_report_upsert: spend_sql.UPSERTED_AVERAGES,
    spend.spend_late_messages: spend_sql.LATE_MESSAGES,
    spend.spend_report_reconcile: spend_sql.MISMATCHED_WINDOWS,
    spend.spend_watermark_tradeoff: spend_sql.LOSSES_BY_DELAY,
    spend.spend_spike_alerts: spend_sql.SPIKES,
}


@pytest.mark.parametrize("report", SQL_BY_REPORT)
def test_report_matches_sql(spark, data_dir, report):
    assert_matches_sql(report(spark, data_dir), SQL_BY_REPORT[report], data_dir)


@pytest.mark.exhaustive
@pytest.mark.parametrize("datasets", ["random_dir", "empty_dir"])
@pytest.mark.parametrize("report", SQL_BY_REPORT)
def test_report_matches_sql_on_random_and_empty_datasets(
    spark, request, datasets, report
):
    dataset_dir = request.getfixturevalue(datasets)
    assert_matches_sql(report(spark, dataset_dir), SQL_BY_REPORT[report], dataset_dir)

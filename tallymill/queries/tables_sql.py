"""DuckDB SQL equivalents of the table, export and script reports."""

LIFECYCLE_STATES = """
    SELECT step_no::INT AS step_no, step_no BETWEEN 2 AND 5 AS main_exists,
        CASE WHEN main_exists THEN (SELECT count(*) FROM students) END AS main_rows,
        step_no >= 4 AS twin_exists,
        CASE WHEN step_no = 4 THEN 0 WHEN step_no > 4 THEN (SELECT count(student_name) FROM students) END AS twin_rows
    FROM range(1, 8) steps(step_no)
"""

EXPORT_METRICS = """
    SELECT unnest(['parquet', 'orc', 'csv']) AS file_format, *
    FROM (
        SELECT op, count(*) AS row_count, count(*) FILTER (cell_value IS NULL) AS null_values,
            count(*) FILTER (cell_value = '') AS empty_values, sum(strlen(row_key))::BIGINT AS key_bytes,
            coalesce(sum(strlen(cell_value)), 0)::BIGINT AS value_bytes
        FROM cell_mutations GROUP BY op)
"""

TOTALS_BY_DIRECTION = """
    SELECT load_no,
        CASE WHEN amount IS NULL THEN 'unknown' WHEN amount < 0 THEN 'refund' ELSE 'spend' END AS direction,
        count(*) AS row_count, sum(amount)::BIGINT AS amount_sum
    FROM account_transactions GROUP BY ALL
"""

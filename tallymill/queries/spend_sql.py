"""DuckDB reference queries for the spend reports."""

COMPLETE_TRANSACTIONS = """
    SELECT * FROM account_transactions
    WHERE account_id IS NOT NULL AND amount IS NOT NULL AND transaction_time IS NOT NULL
"""

_WINDOW_START = "date_trunc('hour', transaction_time) - to_hours(unnest(range(5)))"

TRANSACTION_WINDOWS = (
    f"SELECT *, {_WINDOW_START} AS log_ts FROM ({COMPLETE_TRANSACTIONS})"
)

SLIDING_AVERAGES = f"""
    SELECT account_id, log_ts, (sum(amount) // count(*))::BIGINT AS amount, count(*) AS txn_count
    FROM ({TRANSACTION_WINDOWS}) GROUP BY ALL
"""

UPSERTED_AVERAGES = f"""
    SELECT account_id, log_ts, (sum(w.amount) // count(*))::BIGINT AS amount,
        (sum(w.amount) FILTER (load_no <= 40) // nullif(count(*) FILTER (load_no <= 40), 0))::BIGINT AS previous_amount,
        CASE WHEN min(load_no) > 40 THEN 'inserted' WHEN max(load_no) > 40 THEN 'updated' ELSE 'kept' END AS outcome
    FROM ({TRANSACTION_WINDOWS}) w GROUP BY account_id, log_ts
"""

SPIKES = f"""
    SELECT t.account_id, transaction_time, t.amount, log_ts, a.amount AS baseline
    FROM ({COMPLETE_TRANSACTIONS}) t JOIN ({SLIDING_AVERAGES}) a
        ON a.account_id = t.account_id AND log_ts = date_trunc('hour', transaction_time) - INTERVAL 5 HOUR
    WHERE a.amount > 0 AND t.amount > 10 * a.amount::HUGEINT
"""

LOSSES_BY_DELAY = f"""
    SELECT delay_seconds, count(transaction_time) AS total_rows,
        count(*) FILTER (transaction_time < watermark) AS late_rows,
        count(*) FILTER (date_trunc('hour', transaction_time) + INTERVAL 1 HOUR <= watermark) AS clipped_rows,
        count(*) FILTER (date_trunc('hour', transaction_time) + INTERVAL 5 HOUR <= watermark) AS dropped_rows
    FROM (
        SELECT *, frontier - to_seconds(delay_seconds) AS watermark
        FROM (SELECT unnest([5, 60, 600, 3600, 21600]) AS delay_seconds) LEFT JOIN (
            SELECT transaction_time, max(transaction_time) OVER (
                ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS frontier
            FROM ({COMPLETE_TRANSACTIONS})) ON true)
    GROUP BY delay_seconds
"""

DECODED_MESSAGES = r"""
    SELECT message_id, batch_no, status, if(status = 'ok', account, NULL) AS account_id,
        if(status = 'ok', cents, NULL) AS amount, if(status = 'ok', moment, NULL) AS transaction_time
    FROM (
        SELECT *, string_split(csv_line, ',') AS f,
            CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS account,
            CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS cents,
            CASE WHEN regexp_full_match(f[3], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,3})?')
                AND f[3] >= '0001' THEN try_cast(f[3] AS TIMESTAMP) END AS moment,
            CASE WHEN coalesce(csv_line, '') = '' THEN 'empty' WHEN len(f) <> 3 THEN 'field_count'
                 WHEN account IS NULL OR cents IS NULL THEN 'bad_number'
                 WHEN moment IS NULL THEN 'bad_time' ELSE 'ok' END AS status
        FROM transaction_topic)
"""

MESSAGE_WINDOWS = f"""
    SELECT *, coalesce(log_ts + INTERVAL 5 HOUR <= watermark_ts, false) AS lost
    FROM (
        SELECT *, {_WINDOW_START} AS log_ts
        FROM (
            SELECT *, max(transaction_time) OVER (
                ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
            ) - INTERVAL 5 SECOND AS watermark_ts
            FROM ({DECODED_MESSAGES}) WHERE status = 'ok'))
"""

LATE_MESSAGES = f"""
    SELECT message_id, account_id, amount, transaction_time, watermark_ts, count(*)::INT AS lost_windows
    FROM ({MESSAGE_WINDOWS}) WHERE lost GROUP BY ALL
"""

MISMATCHED_WINDOWS = f"""
    SELECT account_id, log_ts,
        (sum(amount) FILTER (NOT lost) // nullif(count(*) FILTER (NOT lost), 0))::BIGINT AS streamed_amount,
        (sum(amount) // count(*))::BIGINT AS full_amount, count(*) FILTER (lost) AS lost_messages
    FROM ({MESSAGE_WINDOWS}) GROUP BY account_id, log_ts HAVING streamed_amount IS DISTINCT FROM full_amount
"""

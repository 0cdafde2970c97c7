"""DuckDB SQL equivalents of the traffic reports."""

PARSED_LINES = """
    SELECT *, up IS NOT NULL AND down IS NOT NULL AS valid
    FROM (
        SELECT log_file, line_no, raw_line, f[2] AS phone,
            CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN try_cast(f[9] AS BIGINT) END AS up,
            CASE WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN try_cast(f[10] AS BIGINT) END AS down,
            CASE WHEN regexp_full_match(f[1], '[0-9]{13}') THEN epoch_ms(f[1]::BIGINT) END AS logged_at
        FROM (SELECT *, string_split(raw_line, chr(9)) AS f FROM traffic_log))
"""

VALID_LINES = f"SELECT * FROM ({PARSED_LINES}) WHERE valid"

FLOW_SUMS = """
    sum(up)::BIGINT AS up_flow, sum(down)::BIGINT AS down_flow, (sum(up) + sum(down))::BIGINT AS sum_flow
"""

PHONE_TOTALS = f"SELECT phone, {FLOW_SUMS} FROM ({VALID_LINES}) GROUP BY phone"

LINE_STATUSES = f"""
    SELECT log_file, line_no,
        CASE WHEN valid THEN 'ok'
             WHEN len(string_split(rtrim(raw_line, chr(9)), chr(9))) < 10 THEN 'short'
             ELSE 'bad_number' END AS status,
        if(valid, phone, NULL) AS phone, if(valid, up, NULL) AS up_flow,
        if(valid, down, NULL) AS down_flow, up + down AS sum_flow
    FROM ({PARSED_LINES})
"""

FILE_QUALITY = f"""
    SELECT log_file, count(*) AS line_count, count(*) FILTER (NOT valid) AS invalid_lines,
        count(*) FILTER (resent) AS resent_lines,
        coalesce(sum(up::HUGEINT + down) FILTER (resent), 0)::BIGINT AS resent_flow
    FROM (
        SELECT *, valid AND row_number() OVER (PARTITION BY raw_line ORDER BY log_file, line_no) > 1 AS resent
        FROM ({PARSED_LINES}))
    GROUP BY log_file
"""

DAILY_USAGE = f"""
    SELECT phone, coalesce(strftime(logged_at, '%Y-%m-%d'), 'unknown') AS usage_day,
        count(*) AS line_count, {FLOW_SUMS}
    FROM ({VALID_LINES}) GROUP BY ALL
"""

TOP_PHONES = f"""
    SELECT (row_number() OVER (ORDER BY sum_flow DESC, phone))::INT AS place, phone, sum_flow,
        sum_flow::DOUBLE / nullif(sum(sum_flow) OVER (), 0)::DOUBLE AS flow_share
    FROM ({PHONE_TOTALS}) QUALIFY place <= 100
"""

PEAK_WINDOWS = f"""
    SELECT * FROM (
        SELECT phone, date_trunc('hour', logged_at) - to_hours(back) AS log_ts,
            (sum(up) + sum(down))::BIGINT AS sum_flow, count(*) AS line_count
        FROM (SELECT *, unnest(range(5)) AS back FROM ({VALID_LINES}) WHERE logged_at IS NOT NULL)
        GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY phone ORDER BY sum_flow DESC, log_ts) = 1
"""

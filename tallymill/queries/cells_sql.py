"""DuckDB reference queries for the cell table reports."""

from tallymill.queries.students_sql import UPLOADED_PUTS

_ACCEPTED_PUT = (
    "op = 'put' AND col_family IN ('info', 'score') AND qualifier IS NOT NULL"
)

_LIVE_CELLS_TEMPLATE = f"""
    SELECT * FROM (
        SELECT * FROM {{log}} WHERE {_ACCEPTED_PUT}
        QUALIFY row_number() OVER (
            PARTITION BY row_key, col_family, qualifier ORDER BY written_at DESC, mutation_id DESC) = 1) p
    WHERE NOT EXISTS (FROM {{log}} d WHERE d.op = 'delete' AND d.row_key = p.row_key AND d.written_at >= p.written_at)
"""

LIVE_CELLS = _LIVE_CELLS_TEMPLATE.format(log="cell_mutations")

SNAPSHOT_CELLS = _LIVE_CELLS_TEMPLATE.format(
    log="(FROM cell_mutations WHERE written_at < TIMESTAMP '2024-05-13')"
)

SCANNED_CELLS = f"""
    SELECT row_number() OVER (ORDER BY row_key, col_family, qualifier) AS scan_no,
        row_key, col_family, qualifier, cell_value, written_at
    FROM ({LIVE_CELLS})
"""

PROGRAMMING_CELLS_BY_STUDENT = f"""
    SELECT student_id, row_key IS NOT NULL AS found, cell_value, written_at
    FROM students LEFT JOIN ({LIVE_CELLS})
        ON row_key = student_name AND col_family = 'score' AND qualifier = 'programming'
"""

DELETE_EFFECTS = f"""
    SELECT row_key, deleted_at, count(*) FILTER (newest <= deleted_at) AS cells_removed,
        count(*) FILTER (newest > deleted_at) AS cells_live
    FROM (SELECT row_key, max(written_at) AS deleted_at FROM cell_mutations WHERE op = 'delete' GROUP BY row_key)
    LEFT JOIN (
        SELECT row_key, max(written_at) AS newest FROM cell_mutations WHERE {_ACCEPTED_PUT}
        GROUP BY row_key, col_family, qualifier) USING (row_key)
    GROUP BY ALL
"""

STUDENT_RECORDS = f"""
    SELECT row_key,
        max(cell_value) FILTER (name = 'info/student_id') AS id_text,
        max(cell_value) FILTER (name = 'info/class') AS class_name,
        max(cell_value) FILTER (name = 'score/understanding') AS understanding,
        max(cell_value) FILTER (name = 'score/programming') AS programming,
        count(*) FILTER (
            name NOT IN ('info/student_id', 'info/class', 'score/understanding', 'score/programming')
        ) AS other_cells
    FROM (SELECT *, col_family || '/' || qualifier AS name FROM ({LIVE_CELLS})) GROUP BY row_key
"""

CELLS_WITH_UPLOADS = f"""
    SELECT row_key, col_family, qualifier, cell_value, written_at, origin
    FROM (
        SELECT row_key, col_family, qualifier, cell_value, written_at, 'mutation' AS origin,
            mutation_id AS id, 0 AS element_no
        FROM cell_mutations WHERE {_ACCEPTED_PUT}
        UNION ALL
        SELECT row_key, col_family, qualifier, cell_value, uploaded_at, 'upload', upload_id, element_no
        FROM ({UPLOADED_PUTS})) p
    WHERE NOT EXISTS (
        FROM cell_mutations d WHERE d.op = 'delete' AND d.row_key = p.row_key AND d.written_at >= p.written_at)
    QUALIFY row_number() OVER (
        PARTITION BY row_key, col_family, qualifier
        ORDER BY written_at DESC, origin = 'upload' DESC, id DESC, element_no DESC) = 1
"""

CHANGED_CELLS = f"""
    SELECT row_key, col_family, qualifier,
        CASE WHEN o.op IS NULL THEN 'added' WHEN n.op IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
        o.cell_value AS old_value, n.cell_value AS new_value
    FROM ({SNAPSHOT_CELLS}) o FULL JOIN ({LIVE_CELLS}) n USING (row_key, col_family, qualifier)
    WHERE change_kind <> 'changed' OR old_value IS DISTINCT FROM new_value
"""

COMPACTED_LOG = f"""
    ({LIVE_CELLS}) UNION ALL (
        SELECT * FROM cell_mutations WHERE op = 'delete'
        QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY written_at DESC, mutation_id DESC) = 1)
"""

RECONCILED_IDS = f"""
    SELECT row_key, id_text, student_name AS directory_name,
        CASE WHEN id IS NULL THEN 'not_numeric' WHEN student_id IS NULL THEN 'unknown_id'
             WHEN student_name = row_key THEN 'match' ELSE 'name_differs' END AS status
    FROM (
        SELECT row_key, cell_value AS id_text,
            CASE WHEN regexp_full_match(cell_value, '[0-9]{{1,18}}') THEN cell_value::BIGINT END AS id
        FROM ({LIVE_CELLS}) WHERE col_family = 'info' AND qualifier = 'student_id')
    LEFT JOIN students ON id = student_id
"""

STUDENT_SCORES = f"""
    SELECT row_key, class_name,
        CASE WHEN regexp_full_match(understanding, '[0-9]{{1,3}}') THEN understanding::INT END AS understanding,
        CASE WHEN regexp_full_match(programming, '[0-9]{{1,3}}') THEN programming::INT END AS programming
    FROM ({STUDENT_RECORDS})
"""

CLASS_SCORES = f"""
    SELECT class_name, count(*) AS student_count,
        avg(understanding) AS avg_understanding, avg(programming) AS avg_programming
    FROM ({STUDENT_SCORES}) WHERE class_name IS NOT NULL GROUP BY class_name
"""

PREDICTED_SCORES = f"""
    SELECT row_key, understanding, programming,
        CASE WHEN regr_sxx(programming, understanding) OVER () > 0
             THEN regr_intercept(programming, understanding) OVER ()
                + regr_slope(programming, understanding) OVER () * understanding
             ELSE avg(programming) OVER () END AS predicted
    FROM ({STUDENT_SCORES}) WHERE understanding IS NOT NULL
"""

RESTORED_CELLS = (
    f"SELECT row_key, col_family, qualifier, cell_value FROM ({LIVE_CELLS})"
)

TABLE_DROP_STATES = f"""
    SELECT 1 AS step_no, true AS table_exists, count(*) AS cell_count, count(DISTINCT row_key) AS row_count,
        NULL::BIGINT AS leftover_files
    FROM ({LIVE_CELLS})
    UNION ALL VALUES (2, false, NULL, NULL, 0), (3, false, NULL, NULL, 0), (4, true, 0, 0, 0)
    UNION ALL
    SELECT 5, true, count(DISTINCT (row_key, qualifier)), count(DISTINCT row_key), 0
    FROM cell_mutations WHERE {_ACCEPTED_PUT} AND col_family = 'info'
"""

"""DuckDB reference queries for the student directory and upload reports."""

NAMES_FOR_REQUESTS = """
    SELECT request_id, r.student_id, student_name, s.student_id IS NOT NULL AS found
    FROM name_requests r LEFT JOIN students s ON r.student_id = s.student_id
"""

UNMATCHED_IDS = """
    SELECT student_id, count(DISTINCT request_id) AS request_count,
        min(requested_at) AS first_requested, max(requested_at) AS last_requested
    FROM name_requests ANTI JOIN students USING (student_id)
    WHERE student_id IS NOT NULL GROUP BY student_id
"""

PARSED_UPLOADS = """
    SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS elements
    FROM (SELECT *, try_cast(payload AS JSON) AS document FROM student_uploads)
"""

UPLOAD_ELEMENTS = f"""
    SELECT *, coalesce(name <> '', false) AND id_text IS NOT NULL AND class_name IS NOT NULL
        AND understanding IS NOT NULL AND programming IS NOT NULL AS good
    FROM (
        SELECT *, element ->> '$.name' AS name,
            element ->> '$.info.student_id' AS id_text, element ->> '$.info.class' AS class_name,
            element ->> '$.score.understanding' AS understanding,
            element ->> '$.score.programming' AS programming
        FROM (
            SELECT upload_id, uploaded_at, unnest(elements) AS element,
                (generate_subscripts(elements, 1) - 1)::INT AS element_no
            FROM ({PARSED_UPLOADS})))
"""

UPLOAD_CHECKS = f"""
    SELECT upload_id,
        CASE WHEN payload IS NULL THEN 'missing' WHEN elements IS NULL THEN 'malformed'
             WHEN first_bad IS NULL THEN 'ok' ELSE 'has_bad' END AS status,
        coalesce(len(elements), 0)::INT AS element_count, coalesce(good_elements, 0)::INT AS good_count, first_bad
    FROM ({PARSED_UPLOADS}) LEFT JOIN (
        SELECT upload_id, count(*) FILTER (good) AS good_elements, min(element_no) FILTER (NOT good) AS first_bad
        FROM ({UPLOAD_ELEMENTS}) GROUP BY upload_id) USING (upload_id)
"""

UPLOAD_CELLS = f"""
    SELECT upload_id, element_no, row_key, col_family, qualifier,
        last(cell_value ORDER BY member_no) AS cell_value
    FROM (
        SELECT upload_id, element_no, name AS row_key, col_family,
            unnest(json_keys(element -> col_family)) AS qualifier,
            unnest(json_extract_string(element -> col_family, '$.*')) AS cell_value,
            generate_subscripts(json_keys(element -> col_family), 1) AS member_no
        FROM (SELECT *, unnest(['info', 'score']) AS col_family FROM ({UPLOAD_ELEMENTS}))
        WHERE name <> '' AND json_type(element, '$.info') = 'OBJECT' AND json_type(element, '$.score') = 'OBJECT')
    GROUP BY ALL
"""

UPLOADED_PUTS = f"""
    SELECT upload_id, uploaded_at, element_no, name AS row_key,
        unnest(['info', 'info', 'score', 'score']) AS col_family,
        unnest(['student_id', 'class', 'understanding', 'programming']) AS qualifier,
        unnest([id_text, class_name, understanding, programming]) AS cell_value
    FROM ({UPLOAD_ELEMENTS}) WHERE good
"""

LOADED_CELLS = f"""
    SELECT row_key, col_family, qualifier, cell_value FROM ({UPLOADED_PUTS})
    QUALIFY rank() OVER (PARTITION BY row_key ORDER BY uploaded_at DESC, upload_id DESC, element_no DESC) = 1
"""

REFRESHED_DIRECTORY = f"""
    SELECT coalesce(s.student_id, u.id) AS student_id, coalesce(u.name, s.student_name) AS student_name,
        CASE WHEN s.student_id IS NULL THEN 'inserted'
             WHEN u.name IS NOT NULL AND u.name IS DISTINCT FROM s.student_name THEN 'updated'
             ELSE 'kept' END AS outcome
    FROM students s FULL JOIN (
        SELECT try_cast(id_text AS BIGINT) AS id, last(name ORDER BY uploaded_at, upload_id, element_no) AS name
        FROM ({UPLOAD_ELEMENTS}) WHERE good AND regexp_full_match(id_text, '[0-9]{{1,18}}') GROUP BY id
    ) u ON s.student_id = u.id
"""

"""DuckDB SQL equivalents of the directory tree reports."""

ENTRY_PATHS = """
    WITH RECURSIVE paths AS (
        SELECT entry_id, entry_name AS rel_path, 1 AS depth FROM fs_entries WHERE parent_id IS NULL
        UNION ALL
        SELECT e.entry_id, p.rel_path || '/' || e.entry_name, p.depth + 1
        FROM paths p JOIN fs_entries e ON e.parent_id = p.entry_id)
    SELECT side, rel_path, depth, is_dir,
        if(is_dir, NULL, octet_length(coalesce(file_bytes, ''::BLOB))) AS file_size,
        if(is_dir, NULL, sha256(coalesce(file_bytes, ''::BLOB))) AS digest
    FROM paths JOIN fs_entries USING (entry_id)
"""

JOINED_PATHS = f"""
    WITH entries AS ({ENTRY_PATHS})
    SELECT rel_path, s.is_dir AS s_dir, s.file_size AS s_size, s.digest AS s_digest,
        t.is_dir AS t_dir, t.file_size AS t_size, t.digest AS t_digest
    FROM (FROM entries WHERE side = 'source') s FULL JOIN (FROM entries WHERE side = 'target') t USING (rel_path)
"""

COPY_PLAN = f"""
    SELECT row_number() OVER (ORDER BY suffix) - 1 AS seq, '/data/src' || suffix AS source_uri,
        '/backup/dst' || suffix AS dest_uri, is_dir, (seq % least(16, count(*) OVER ()))::INT AS worker_no
    FROM (
        SELECT '/' || rel_path AS suffix, is_dir FROM ({ENTRY_PATHS}) WHERE side = 'source'
        UNION ALL SELECT '', true)
"""

DISK_USAGE = f"""
    WITH entries AS ({ENTRY_PATHS}),
    directories AS (
        SELECT side, rel_path, depth, rel_path || '/' AS prefix FROM entries WHERE is_dir
        UNION ALL SELECT DISTINCT side, '', 0, '' FROM entries)
    SELECT d.side, d.rel_path, count(*) FILTER (NOT e.is_dir AND e.depth = d.depth + 1) AS direct_files,
        count(*) FILTER (NOT e.is_dir) AS file_count, count(*) FILTER (e.is_dir) AS dir_count,
        coalesce(sum(e.file_size), 0)::BIGINT AS total_bytes
    FROM directories d LEFT JOIN entries e ON e.side = d.side AND starts_with(e.rel_path, d.prefix)
    GROUP BY d.side, d.rel_path
"""

TREE_DIFFERENCES = f"""
    SELECT rel_path,
        CASE WHEN t_dir IS NULL THEN 'missing' WHEN s_dir IS NULL THEN 'extra' WHEN s_dir <> t_dir THEN 'kind'
             WHEN s_size <> t_size THEN 'size' WHEN s_digest <> t_digest THEN 'content' END AS difference,
        s_size AS source_size, t_size AS target_size
    FROM ({JOINED_PATHS}) WHERE difference IS NOT NULL
"""

"""DuckDB SQL equivalents of the compaction planning reports."""

DATA_FILES = "SELECT * FROM table_files WHERE file_name[1] NOT IN ('_', '.')"

SELECTED_FILES = f"""
    SELECT f.*, table_type, coalesce(file_num, 0) AS wanted
    FROM ({DATA_FILES}) f JOIN catalog_tables USING (table_id)
    WHERE NOT EXISTS (
        FROM (SELECT table_id, unnest(partition_spec) AS entry FROM catalog_tables) s
        WHERE s.table_id = f.table_id
            AND NOT list_contains(string_split(f.relative_path, '/'), entry.spec_column || '=' || entry.spec_value))
"""

DIRECTORY_STATS = f"""
    SELECT table_id, relative_path, count(*) AS file_count, sum(file_size)::BIGINT AS total_size,
        min(file_size) AS min_size, max(file_size) AS max_size,
        (sum(count(*)) OVER (PARTITION BY table_id))::BIGINT AS table_file_count
    FROM ({DATA_FILES}) GROUP BY table_id, relative_path
"""

HOTSPOTS = f"""
    SELECT (row_number() OVER (ORDER BY excess_files DESC, table_name, relative_path))::INT AS place, *
    FROM (
        SELECT table_name, relative_path, file_count, total_size,
            (file_count - greatest(1, (total_size::HUGEINT + 134217727) // 134217728))::BIGINT AS excess_files
        FROM ({DIRECTORY_STATS}) JOIN catalog_tables USING (table_id)
        WHERE table_type = 'MANAGED' AND excess_files > 0)
    QUALIFY place <= 100
"""

REQUEST_STATUSES = f"""
    SELECT table_id, count(file_name) AS file_count, count(DISTINCT relative_path) AS dir_count,
        CASE WHEN c.table_type = 'EXTERNAL' THEN 'external' WHEN file_count = 0 THEN 'no_files'
             WHEN coalesce(file_num, 0) = 0 THEN 'by_size' WHEN file_num > file_count THEN 'too_few_files'
             WHEN file_num < dir_count THEN 'too_many_partitions' ELSE 'by_count' END AS status
    FROM catalog_tables c LEFT JOIN ({SELECTED_FILES}) USING (table_id)
    GROUP BY table_id, c.table_type, file_num
"""

_GROUPS_BY_SIZE_TEMPLATE = """
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT table_id, relative_path, file_name, file_size,
            row_number() OVER (PARTITION BY table_id, relative_path ORDER BY file_name) AS file_no
        FROM ({files})),
    packed AS (
        SELECT *, 0::BIGINT AS group_no, file_size::HUGEINT AS filled FROM numbered WHERE file_no = 1
        UNION ALL
        SELECT n.*, p.group_no + (p.filled > 0 AND p.filled + n.file_size > 134217728)::INT,
            if(p.filled > 0 AND p.filled + n.file_size > 134217728, 0, p.filled) + n.file_size
        FROM packed p JOIN numbered n
            ON n.table_id = p.table_id AND n.relative_path = p.relative_path AND n.file_no = p.file_no + 1)
    SELECT table_id, relative_path, file_name, file_size, group_no FROM packed
"""

_FILE_ALLOCATIONS_TEMPLATE = """
    SELECT table_id, relative_path, c AS file_count,
        (1 + quota + (row_number() OVER (PARTITION BY table_id ORDER BY remainder DESC, relative_path)
            <= n - p - sum(quota) OVER (PARTITION BY table_id))::INT)::BIGINT AS file_share
    FROM (
        SELECT *, (n - p) * (c - 1) // greatest(1, t - p) AS quota, (n - p) * (c - 1) % greatest(1, t - p) AS remainder
        FROM (
            SELECT table_id, relative_path, file_num AS n, count(*) AS c,
                count(*) OVER (PARTITION BY table_id) AS p, sum(count(*)) OVER (PARTITION BY table_id) AS t
            FROM ({files}) JOIN catalog_tables USING (table_id) GROUP BY table_id, relative_path, file_num)
        WHERE n BETWEEN p AND t)
"""

GROUPS_BY_SIZE = _GROUPS_BY_SIZE_TEMPLATE.format(files=DATA_FILES)

FILE_ALLOCATIONS = _FILE_ALLOCATIONS_TEMPLATE.format(files=DATA_FILES)

GROUPS_BY_COUNT = f"""
    SELECT table_id, relative_path, file_name,
        (row_number() OVER (PARTITION BY table_id ORDER BY relative_path, file_name) - 1)
            * file_num // count(*) OVER (PARTITION BY table_id) AS group_no
    FROM ({DATA_FILES}) JOIN catalog_tables USING (table_id)
    WHERE len(partition_columns) = 0
    QUALIFY file_num BETWEEN 1 AND count(*) OVER (PARTITION BY table_id)
"""

_ELIGIBLE_FILES = f"SELECT * FROM ({SELECTED_FILES}) WHERE table_type <> 'EXTERNAL'"

PLANNED_OUTPUTS = f"""
    SELECT table_id, relative_path, group_no, count(*) AS input_files,
        sum(file_size)::BIGINT AS input_bytes, min(file_name) AS first_file
    FROM (
        ({_GROUPS_BY_SIZE_TEMPLATE.format(files=_ELIGIBLE_FILES + " AND wanted = 0")})
        UNION ALL
        SELECT table_id, relative_path, file_name, file_size,
            (row_number() OVER (PARTITION BY table_id, relative_path ORDER BY file_name) - 1) * file_share // file_count
        FROM ({_ELIGIBLE_FILES}) JOIN ({_FILE_ALLOCATIONS_TEMPLATE.format(files=_ELIGIBLE_FILES)}) USING (table_id, relative_path))
    GROUP BY ALL
"""

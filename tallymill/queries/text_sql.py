"""DuckDB SQL equivalents of the inverted index and filler format reports."""

_TOKENIZE_TEMPLATE = (
    "if(rtrim({text}, ' ') = '', [], string_split(rtrim({text}, ' '), ' '))"
)
_WORDS = f"if(line_text = '', [''], {_TOKENIZE_TEMPLATE.format(text='line_text')})"
_STRIP_FILLERS_TEMPLATE = "regexp_replace({text}, ' ge{{2,256}}k', '', 'g')"

_TERM_COUNTS_TEMPLATE = f"""
    SELECT word, file_id, count(*) AS occurrences
    FROM (SELECT file_id, unnest({_WORDS}) AS word FROM {{lines}})
    GROUP BY ALL
"""

TERM_COUNTS = _TERM_COUNTS_TEMPLATE.format(lines="text_lines")

DELIVERED_TERM_COUNTS = _TERM_COUNTS_TEMPLATE.format(
    lines=f"(SELECT file_id, {_STRIP_FILLERS_TEMPLATE.format(text='stored_text')} AS line_text FROM filler_lines)"
)

POSTING_PAGES = f"""
    SELECT word, file_id >> 16 AS page_no,
        string_agg(file_id || ':' || occurrences, ',' ORDER BY file_id) AS postings,
        count(*) AS file_count, sum(occurrences)::BIGINT AS total_count
    FROM ({TERM_COUNTS}) GROUP BY word, page_no
"""

UPDATED_POSTINGS = f"""
    SELECT *, 'kept' AS origin FROM ({TERM_COUNTS}) WHERE file_id NOT IN (SELECT file_id FROM filler_lines)
    UNION ALL
    SELECT *, if(file_id IN (SELECT file_id FROM text_lines), 'replaced', 'added') FROM ({DELIVERED_TERM_COUNTS})
"""

FILES_WITH_ALL_WORDS = f"""
    SELECT search_no, file_id, sum(occurrences)::BIGINT AS hits
    FROM ({TERM_COUNTS}) JOIN (
        SELECT search_no, unnest(words) AS word, len(words) AS wanted
        FROM (VALUES (1, ['lomi', 'tave']), (2, ['dorim', 'kelu', 'brani']), (3, ['Lomi', 'vrano']),
                     (4, ['lomi', 'qqq'])) searches(search_no, words)) USING (word)
    GROUP BY search_no, file_id, wanted HAVING count(*) = wanted
"""

TFIDF_WEIGHTS = f"""
    SELECT *, occurrences * ln(
        (SELECT count(DISTINCT file_id) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight
    FROM ({TERM_COUNTS}) WHERE word <> ''
"""

RANKED_FILES = f"""
    SELECT search_no,
        (row_number() OVER (PARTITION BY search_no ORDER BY round(score, 6) DESC, file_id))::INT AS place,
        file_id, score
    FROM (
        SELECT search_no, file_id, sum(weight) AS score
        FROM ({TFIDF_WEIGHTS}) JOIN (
            SELECT search_no, unnest(words) AS word
            FROM (VALUES (1, ['dorim', 'kelu']), (2, ['nakel', 'fomel', 'vrano']), (3, ['Lomi', 'qqq']))
                searches(search_no, words)) USING (word)
        GROUP BY ALL)
    QUALIFY place <= 10
"""

PHRASE_MATCHES = """
    SELECT phrase_no, file_id, line_no, word_no::INT AS word_no
    FROM (
        SELECT *, unnest(words) AS word, generate_subscripts(words, 1) AS word_no
        FROM (SELECT file_id, line_no, regexp_extract_all(line_text, '[^ ]+') AS words FROM text_lines))
    JOIN (VALUES (1, ['lomi', 'tave']), (2, ['ul', 'ek', 'oth']), (3, ['ul', 'ul'])) phrases(phrase_no, phrase)
        ON word = phrase[1] AND words[word_no : word_no + len(phrase) - 1] = phrase
"""

FILE_KEYWORDS = f"""
    SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY round(weight, 6) DESC, word))::INT AS place,
        word, occurrences, weight
    FROM ({TFIDF_WEIGHTS}) QUALIFY place <= 5
"""

ROUNDTRIP_LINES = f"""
    SELECT file_id, line_no, rtrim({_STRIP_FILLERS_TEMPLATE.format(text="line_text")}, ' ') AS read_text,
        read_text = rtrim(line_text, ' ') AS lossless
    FROM text_lines
"""

FILLER_AUDIT = f"""
    WITH lines AS (SELECT *, {_TOKENIZE_TEMPLATE.format(text="stored_text")} AS pieces FROM filler_lines),
    markers AS (
        SELECT *, length(piece) - 2
            = piece_no - 1 - lag(piece_no, 1, 0) OVER (PARTITION BY file_id, line_no ORDER BY piece_no) AS counts_run
        FROM (SELECT file_id, line_no, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS piece_no FROM lines)
        WHERE piece_no > 1 AND regexp_full_match(piece, 'ge{{2,256}}k')),
    marked AS (
        SELECT file_id, line_no, count(*) AS found, sum(length(piece) + 1) AS bytes,
            bool_and(counts_run) AS all_count, max(piece_no) AS last_no
        FROM markers GROUP BY ALL)
    SELECT file_id, count(*) AS line_count,
        count(*) FILTER (NOT coalesce(all_count, true) OR len(pieces) - coalesce(last_no, 0) > 1) AS irregular_lines,
        coalesce(sum(found), 0)::BIGINT AS marker_count, coalesce(sum(bytes), 0)::BIGINT AS marker_bytes,
        sum(strlen(stored_text))::BIGINT AS stored_bytes
    FROM lines LEFT JOIN marked USING (file_id, line_no) GROUP BY file_id
"""

LINES_AFTER_APPEND = """
    SELECT delivery_no, file_id, line_no, rtrim(regexp_replace(stored_text, ' ge{2,256}k', '', 'g'), ' ') AS read_text
    FROM (SELECT 1 AS delivery_no, * FROM filler_lines UNION ALL SELECT 2, * FROM text_lines)
"""

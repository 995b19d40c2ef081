"""Shared SQL fragments for the DuckDB reference queries.

``LIBRARY_CTES``, ``FOLDER_CTES`` and ``FEED_CTES`` each open a ``WITH`` clause; a query can append
more CTEs after a comma. The queries favor clarity and correctness over performance.
"""

_CASED_LETTERS = r"\p{Lu}\p{Ll}\p{Lt}"


def lower(expr: str) -> str:
    """Build a lowercase expression that handles dotted I and final sigma, unlike DuckDB's."""
    dotted_i_expr = f"replace({expr}, 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted_i_expr}, '([{_CASED_LETTERS}])Σ($|[^{_CASED_LETTERS}])', '\1ς\2', 'g'))"


def ranked(source: str, partition_by: str = "", order_by: str = "n DESC, word") -> str:
    """Build a subquery that adds ``pos``, the zero-based row number within each partition."""
    partition_clause = f"PARTITION BY {partition_by} " if partition_by else ""
    return f"(SELECT *, row_number() OVER ({partition_clause}ORDER BY {order_by}) - 1 AS pos FROM {source})"


def tokenize_subquery(source: str) -> str:
    """Build a subquery that explodes ``text`` into ``token``, ``place`` and ``word`` rows."""
    return rf"""(
    SELECT *, {lower("token")} AS word
    FROM (
        SELECT * EXCLUDE (text, runs), unnest(runs) AS token, generate_subscripts(runs, 1) AS place
        FROM (SELECT *, regexp_extract_all(text, '\p{{L}}+') AS runs FROM {source})
    )
)"""


FREQUENCY_LINE_EXPR = "word || ' : ' || n"
RANKED_LINE_EXPR = "'#' || pos || ': ' || word || ' (' || n || ')'"

STOP_WORDS_CTE = f"""stops AS (
    SELECT DISTINCT lang, {lower("entry")} AS word FROM stop_words WHERE entry IS NOT NULL
)"""

_TOTALS_CTES = """totals AS (SELECT lang, word, count(*) AS n FROM tokens GROUP BY ALL),
content AS (SELECT * FROM totals ANTI JOIN stops USING (lang, word))"""

LIBRARY_CTES = f"""WITH RECURSIVE {STOP_WORDS_CTE},
all_tokens AS {tokenize_subquery("book_lines")},
tokens AS (SELECT * FROM all_tokens JOIN books USING (book_id)),
placed AS {ranked("tokens", "book_id", "line_no, place")},
book_counts AS (SELECT lang, book_id, word, count(*) AS n FROM tokens GROUP BY ALL),
book_content AS (SELECT * FROM book_counts ANTI JOIN stops USING (lang, word)),
{_TOTALS_CTES}"""

# Regexes over hex-encoded UTF-8: prefixes of 3- and 4-byte sequences, and any complete character.
_UTF8_CONTINUATION_BYTE = "[89AB]."
_UTF8_THREE_BYTE_PREFIX = f"(?:E0[AB].|ED[89].|E[1-9ABCEF]{_UTF8_CONTINUATION_BYTE})"
_UTF8_FOUR_BYTE_PREFIX = f"(?:F0[9AB].|F48.|F[123]{_UTF8_CONTINUATION_BYTE})"
_UTF8_CHARACTER = f"[0-7].|(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}|{_UTF8_THREE_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}|{_UTF8_FOUR_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}{_UTF8_CONTINUATION_BYTE}"
_REPAIRED_TEXT_EXPR = f"""decode(unhex(array_to_string(list_transform(
        regexp_extract_all(
            hex(raw_bytes), '{_UTF8_CHARACTER}|{_UTF8_THREE_BYTE_PREFIX}|{_UTF8_FOUR_BYTE_PREFIX}(?:{_UTF8_CONTINUATION_BYTE})?|..'
        ),
        lambda unit: if(regexp_full_match(unit, '{_UTF8_CHARACTER}'), unit, 'EFBFBD')
    ), '')))"""

FOLDER_CTES = rf"""WITH {STOP_WORDS_CTE},
named_files AS (
    SELECT *, split_part(file_path, '/', 1) AS lang, split_part(file_path, '/', 2) AS file_name,
        len(string_split(file_path, '/')) = 2 AS placed
    FROM corpus_files
),
folder_files AS (
    SELECT file_path, lang, file_name,
        regexp_replace(coalesce(try(decode(raw_bytes)), {_REPAIRED_TEXT_EXPR}), '^\x{{FEFF}}', '')
            AS text
    FROM named_files SEMI JOIN languages USING (lang)
    WHERE placed AND raw_bytes IS NOT NULL AND left(file_name, 1) NOT IN ('_', '.')
),
folder_lines AS (
    SELECT lang, file_name,
        unnest(string_split(regexp_replace(regexp_replace(
            text, '\r\n?', chr(10), 'g'), '\n$', ''), chr(10))) AS text
    FROM folder_files WHERE text <> ''
),
folder_books AS (SELECT * FROM folder_files WHERE file_name LIKE '%.txt'),
listed_stops AS (SELECT * FROM stops SEMI JOIN languages USING (lang)),
tokens AS {tokenize_subquery("folder_books")},
book_counts AS (SELECT file_path, word, count(*) AS n FROM tokens GROUP BY ALL),
{_TOTALS_CTES}"""

FEED_CTES = f"""WITH {STOP_WORDS_CTE},
feed AS (SELECT DISTINCT * FROM line_feed),
all_tokens AS {tokenize_subquery("feed")},
tokens AS (SELECT * FROM all_tokens WHERE lang IS NOT NULL),
{_TOTALS_CTES}"""

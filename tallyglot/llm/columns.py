"""Column expressions shared by several operators. All of them run in the JVM."""

import json
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches runs of digits, a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def extract_words(text: Column | str) -> Column:
    """Lowercase A-Z and return the matches of ``WORD_PATTERN``. Null text gives an empty array.

    Replacing separators with spaces and splitting is much faster than matching the regex.
    """
    normalized = F.translate(
        sanitize_text(text),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "")


def nested_literal(value: list | dict, schema: str) -> Column:
    """Encode a nested Python value as one literal, so large values do not bloat the query plan."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name

"""Tokenization and text decoding.

A *token* is a maximal run of Unicode letters. Digits, apostrophes, hyphens and combining marks all
separate tokens. A *word* is a lowercased token. No stemming, folding or normalization is applied.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"\p{L}+"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def tokens(text: Column | str) -> Column:
    """Split ``text`` into tokens, preserving their order and case."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def lowercase_tokens(token_list: Column | str) -> Column:
    """Lowercase an array of tokens."""
    return F.transform(token_list, lambda token: F.lower(token))


def words(text: Column | str) -> Column:
    """Split ``text`` into lowercase words, preserving their order.

    Tokenization must come first: the lowercase form of U+0130 (dotted capital I) ends in a
    combining mark, which would otherwise split the word in two.
    """
    return lowercase_tokens(tokens(text))


def has_letter(text: Column | str) -> Column:
    """Check whether ``text`` contains at least one token."""
    return F.regexp_like(text, F.lit(r"\p{L}"))


def is_token(text: Column | str) -> Column:
    """Check whether ``text`` is exactly one token."""
    return F.regexp_like(text, F.lit(rf"\A{TOKEN_PATTERN}\z"))


def decode_utf8(content: Column) -> Column:
    """Decode UTF-8 content, stripping a leading BOM and replacing invalid bytes with U+FFFD."""
    text = F.make_valid_utf8(content.cast("string"))
    has_bom = content.cast("string").startswith(BYTE_ORDER_MARK)
    return F.when(has_bom, F.substr(text, F.lit(2))).otherwise(text)


def split_lines(text: Column | str) -> Column:
    """Split ``text`` on LF, CRLF or CR. A trailing line break does not add an empty line."""
    return F.regexp_extract_all(text, F.lit(r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)"), 1)

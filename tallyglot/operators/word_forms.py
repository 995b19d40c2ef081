"""Analyze what tokenization hides: mixed scripts, split word forms and capitalization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglot.functions.arithmetic import sum_where
from tallyglot.operators.counting import count_words, sum_book_counts, tokenize
from tallyglot.operators.library import BOOK
from tallyglot.operators.stop_lists import mark_stop_words, remove_stop_words

_LATIN_PATTERN = r"\p{IsLatin}"
_CYRILLIC_PATTERN = r"\p{IsCyrillic}"
_CAPITALIZED_PATTERN = r"\A[\p{Lu}\p{Lt}]"

# Matches a straight or typographic apostrophe, a hyphen or a combining mark.
_JOINER_PATTERN = r"['’\-\p{M}]"
# Anchored at the start of a word and possessive, so that matching stays linear on long words.
_JOINED_FORM_PATTERN = rf"(?<!\p{{L}})\p{{L}}++(?:{_JOINER_PATTERN}\p{{L}}++)++"


def find_mixed_script_words(lines: DataFrame) -> DataFrame:
    """Find words that mix Latin and Cyrillic letters, counted separately from their homoglyphs."""
    candidate_lines = lines.filter(
        F.col("text").rlike(_CYRILLIC_PATTERN) & F.col("text").rlike(_LATIN_PATTERN)
    )
    mixed_script_counts = count_words(candidate_lines, BOOK).filter(
        F.col("word").rlike(_LATIN_PATTERN) & F.col("word").rlike(_CYRILLIC_PATTERN)
    )
    return sum_book_counts(mixed_script_counts, ["lang"]).withColumns(
        {
            "n_latin": F.regexp_count("word", F.lit(_LATIN_PATTERN)),
            "n_cyrillic": F.regexp_count("word", F.lit(_CYRILLIC_PATTERN)),
        }
    )


def count_split_word_forms(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count forms such as ``can't`` or ``celle-ci``, and flag those on their language's stop list."""
    forms = lines.filter(F.col("text").rlike(_JOINER_PATTERN)).select(
        "lang",
        F.explode(F.regexp_extract_all("text", F.lit(_JOINED_FORM_PATTERN), 0)).alias(
            "form"
        ),
    )
    counts = forms.groupBy("lang", F.lower("form").alias("word")).agg(
        F.count("*").alias("n")
    )
    return mark_stop_words(counts, stop_words).toDF("lang", "form", "n", "on_stop_list")


def find_proper_names(
    lines: DataFrame, stop_words: DataFrame, min_count: int = 10, min_percent: int = 90
) -> DataFrame:
    """Find non-stop words that are nearly always capitalized, with their most common ``spelling``."""
    spelling_counts = (
        tokenize(lines).groupBy("lang", "token").agg(F.count("*").alias("uses"))
    )
    word_stats = spelling_counts.groupBy("lang", F.lower("token").alias("word")).agg(
        F.sum("uses").alias("n"),
        sum_where(F.col("token").rlike(_CAPITALIZED_PATTERN), "uses").alias(
            "n_capitalized"
        ),
        F.min(F.struct(-F.col("uses"), "token"))["token"].alias("spelling"),
    )
    is_mostly_capitalized = 100 * F.col("n_capitalized") >= min_percent * F.col("n")
    proper_names = word_stats.filter((F.col("n") >= min_count) & is_mostly_capitalized)
    return remove_stop_words(proper_names, stop_words)

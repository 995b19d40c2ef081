"""Format and parse the lines of frequency reports and ranked reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = r"(\p{L}[\p{L}\p{M}]*)"
_FREQUENCY_PATTERN = rf"\A{_WORD} : ([0-9]+)\z"
_RANKED_PATTERN = rf"\A#[0-9]+: {_WORD} \(([0-9]+)\)\z"


def format_frequency_line(word: Column | str = "word", n: Column | str = "n") -> Column:
    """Render one line of a frequency report, such as ``cat : 3``."""
    return F.concat(word, F.lit(" : "), n)


def format_ranked_line(
    pos: Column | str = "pos", word: Column | str = "word", n: Column | str = "n"
) -> Column:
    """Render one line of a ranked report, such as ``#0: cat (3)``."""
    return F.concat(F.lit("#"), pos, F.lit(": "), word, F.lit(" ("), n, F.lit(")"))


def parse_frequency_line(line: Column) -> list[Column]:
    """Parse ``word`` and ``n`` from a frequency line. A malformed line fails the job."""
    return _parse_report_line(line, _FREQUENCY_PATTERN, "word : count")


def parse_ranked_line(line: Column) -> list[Column]:
    """Parse ``word`` and ``n`` from a ranked line. A malformed line fails the job."""
    return _parse_report_line(line, _RANKED_PATTERN, "#pos: word (count)")


def parse_rank(line: Column) -> Column:
    """Parse ``pos`` from a ranked line."""
    return F.regexp_extract(line, r"\A#([0-9]+): ", 1).cast("long").alias("pos")


def _parse_report_line(
    line: Column, pattern: str, expected_format: str
) -> list[Column]:
    parse_error = F.raise_error(
        F.concat(F.lit(f'report line is not "{expected_format}": '), line)
    )

    def extract_group(index: int) -> Column:
        return F.coalesce(
            F.nullif(F.regexp_extract(line, pattern, index), F.lit("")), parse_error
        )

    return [extract_group(1).alias("word"), extract_group(2).cast("long").alias("n")]

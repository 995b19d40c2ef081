"""Synthetic test data helpers and a pure-Python reference tokenizer."""

import re

from pyspark.sql import functions as F

from tallyglot.runtime.session import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row Scan rescan tagged set words score spans n_words node place block ids host wrapper "
    "layout fingerprint rows segment rank _salt a.b"
).split()


def create_documents_df(spark, rows, partitions=2):
    return create_local_df(spark, DOCUMENTS_SCHEMA, rows).coalesce(partitions)


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def generate_random_words(rng, length, vocab_size=5000):
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]

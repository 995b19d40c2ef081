"""Test the JVM tokenizer against the reference regex."""

from tallyglot.llm.columns import extract_words
from tests.llm.support import create_documents_df, words
from tests.support.frames import collect_sorted_rows


def test_word_boundaries_match_reference_regex(spark):
    characters = [*map(chr, range(0x180)), "\N{KELVIN SIGN}", "\N{LINE SEPARATOR}", "𝒜"]
    texts = [
        None,
        "",
        " \n ",
        *(f"{c}a{c}B{c}{c}7{c}" for c in characters),
        "".join(characters),
    ]
    result = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", extract_words("text")
    )
    assert collect_sorted_rows(result) == [
        (doc_id, words(text)) for doc_id, text in enumerate(texts)
    ]

"""Test authorship attribution across multiple blocks of books and authors."""

from tallyglot.models.attribution import predict
from tallyglot.runtime.session import create_local_df
from tests.support.frames import BOOK_COUNTS_SCHEMA, collect_sorted_rows


def test_predict_breaks_ties_by_author_name_without_replicating_vectors(
    spark, written_plans
):
    model_rows = [("x", f"author {i}", f"word{i % 2}", 2) for i in range(10)]
    model_df = create_local_df(
        spark, "lang string, author string, word string, n bigint", model_rows
    )
    book_rows = [*(("x", i, f"word{i % 2}", 1) for i in range(8)), ("y", 9, "word0", 1)]
    predictions_df = predict(
        model_df, create_local_df(spark, BOOK_COUNTS_SCHEMA, book_rows), block_size=1
    )
    assert collect_sorted_rows(predictions_df) == [
        (i, f"author {i % 2}") for i in range(8)
    ]
    assert not any("explode(sequence" in plan for plan in written_plans)

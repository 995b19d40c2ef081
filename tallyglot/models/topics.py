"""Per-language topic modeling with non-negative matrix factorization (NMF).

Each language's book-word matrix is factorized into book-topic and topic-word matrices using
alternating least squares (ALS), clipping negative values to zero (Berry et al., 2007). All
languages are fitted in the same Spark jobs, and both factors remain distributed DataFrames with a
``loadings`` array per book or word. The matrix is partitioned once by book and once by word, so
each iteration transfers only the factors. Only a k-by-k matrix per language is inverted on the
driver.
"""

import warnings
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglot.functions.vectors import array_sum, dot, norm, weighted_sum
from tallyglot.operators.joins import attach
from tallyglot.operators.library import BOOK
from tallyglot.operators.matrices import SparseMatrix, assign_word_ids
from tallyglot.operators.ordering import top_k_per_group
from tallyglot.operators.vocabulary import compute_document_frequencies
from tallyglot.runtime.scratch import materialize, release
from tallyglot.runtime.session import create_local_df


@dataclass(frozen=True)
class TopicModel:
    """The result of ``fit_topics``.

    ``words`` (``lang, topic_no, pos, word, weight``) holds each topic's top words and their
    normalized weights. ``mixes`` (``lang, book_id, topic_no, share``) holds each book's topic
    distribution, whose shares sum to 1.
    """

    words: DataFrame
    mixes: DataFrame


def fit_topics(
    book_counts: DataFrame,
    k: int = 8,
    leading_words: int = 10,
    tolerance: float = 0.01,
    max_iterations: int = 100,
    seed: int = 0,
) -> TopicModel:
    """Fit up to ``k`` topics per language, using the full vocabulary of ``book_counts``.

    ``book_counts`` should be materialized, with stop words already removed. Fitting stops once no
    language's explained sum of squares improves by more than the relative ``tolerance``, and warns
    if it has not converged within ``max_iterations``. Topics with zero weight are omitted.
    """
    idf = F.log((F.col("lang_books") + 1) / F.col("n_books")).alias("idf")
    vocabulary, word_seed = assign_word_ids(
        compute_document_frequencies(book_counts).select("lang", "word", idf)
    )
    tf_idf = _compute_tf_idf(book_counts, vocabulary.drop("id"))
    word_id = F.xxhash64(F.lit(word_seed), "word")
    matrix_cols = ("lang", "row", "column", "value")
    book_word_matrix = SparseMatrix(
        tf_idf.select("lang", "book_id", word_id, "value").toDF(*matrix_cols)
    )
    word_book_matrix = SparseMatrix(
        tf_idf.select("lang", word_id, "book_id", "value").toDF(*matrix_cols)
    )

    initial_loadings = [
        F.xxhash64("id", F.lit(seed), F.lit(topic_no)) / 2.0**64 + 0.5
        for topic_no in range(k)
    ]
    books = tf_idf.select(*BOOK).distinct().toDF("lang", "id")
    book_factors = materialize(books.withColumn("loadings", F.array(*initial_loadings)))
    (book_grams, _), best_ss, to_release = (
        _compute_factor_stats(book_factors, k),
        defaultdict(float),
        [tf_idf, book_factors],
    )
    for _ in range(max(max_iterations, 1)):
        word_solution = _solve_least_squares(
            word_book_matrix.times(book_factors, "loadings", k), book_grams
        )
        word_factors = materialize(word_solution.drop("match"))
        word_grams, _ = _compute_factor_stats(word_factors, k)
        book_factors = materialize(
            _solve_least_squares(
                book_word_matrix.times(word_factors, "loadings", k), word_grams
            )
        )
        book_grams, inner_products = _compute_factor_stats(book_factors, k)
        release(*to_release)
        to_release = [word_factors, book_factors]
        # Explained sum of squares of the optimally scaled product of the two factors.
        explained_ss = {
            lang: inner_product**2 / (book_grams[lang] * word_grams[lang]).sum()
            for lang, inner_product in inner_products.items()
        }
        if all(
            ss <= (1 + tolerance) * best_ss[lang] for lang, ss in explained_ss.items()
        ):
            break
        best_ss.update(
            {lang: max(ss, best_ss[lang]) for lang, ss in explained_ss.items()}
        )
    else:
        warnings.warn(f"the topics had not converged after {max_iterations} iterations")
    book_word_matrix.release()
    word_book_matrix.release()

    book_factors = book_factors.withColumnRenamed("id", "book_id")
    vocab_factors = word_factors.join(vocabulary, ["id", "lang"])
    loadings = vocab_factors.select(
        "lang", "word", F.posexplode("loadings").alias("topic_no", "loading")
    )
    sort_order = [F.desc("loading"), F.asc("word")]
    top_words = top_k_per_group(
        loadings.filter("loading > 0"), ["lang", "topic_no"], sort_order, leading_words
    )
    topic_totals = word_factors.groupBy("lang").agg(
        weighted_sum("loadings", F.lit(1.0), k).alias("masses")
    )
    weight = (F.col("loading") / F.col("masses")[F.col("topic_no")]).alias("weight")
    topic_words = attach(top_words, topic_totals, ["lang"]).select(
        "lang", "topic_no", "pos", "word", weight
    )
    return TopicModel(
        topic_words,
        _compute_topic_mixtures(
            attach(book_factors, topic_totals, ["lang"], spread_by=["book_id"])
        ),
    )


def label_topic_mixtures(model: TopicModel) -> DataFrame:
    """Return each book's topic shares, labeled with each topic's ``leading_words``."""
    sorted_words = F.sort_array(F.collect_list(F.struct("pos", "word")))["word"]
    labels = model.words.groupBy("lang", "topic_no").agg(
        sorted_words.alias("leading_words")
    )
    labeled = attach(model.mixes, labels, ["lang", "topic_no"], spread_by=["book_id"])
    return labeled.select("book_id", "lang", "topic_no", "share", "leading_words")


def _compute_tf_idf(book_counts: DataFrame, word_idf: DataFrame) -> DataFrame:
    """Compute log-scaled TF-IDF, normalized per book so that long books do not dominate."""
    value = (F.log1p("n") * F.col("idf")).alias("value")
    tf_idf = materialize(
        attach(book_counts, word_idf, ["lang", "word"]).select(*BOOK, "word", value)
    )
    norms = tf_idf.groupBy("book_id").agg(norm("value").alias("norm"))
    with_norms = attach(tf_idf, norms, ["book_id"], spread_by=["word"])
    return materialize(
        with_norms.select(*BOOK, "word", F.expr("value / norm AS value"))
    )


def _solve_least_squares(
    products: DataFrame, gram_matrices: dict[str, np.ndarray]
) -> DataFrame:
    """Solve for the least-squares ``loadings`` of each ``id``, clipping negative values to zero.

    ``products`` is the data matrix times the fixed factor, and ``gram_matrices`` holds that
    factor's Gram matrix per language. The ``match`` output column is the inner product of each
    matrix row with its reconstruction.
    """
    rows = [
        (lang, np.linalg.pinv(gram, rcond=1e-10).tolist())
        for lang, gram in gram_matrices.items()
    ]
    schema = "lang string, inverse array<array<double>>"
    inverses = create_local_df(products.sparkSession, schema, rows)

    def compute_loading(inverse_row: Column) -> Column:
        return F.greatest(dot(inverse_row, "product"), F.lit(0.0))

    return (
        attach(products, inverses, ["lang"], spread_by=["id"])
        .withColumn("loadings", F.transform("inverse", compute_loading))
        .select("lang", "id", "loadings", dot("loadings", "product").alias("match"))
    )


def _compute_factor_stats(
    factor: DataFrame, k: int
) -> tuple[dict[str, np.ndarray], dict[str, float]]:
    """Return the factor's k-by-k Gram matrix and ``match`` sum (0 if absent) per language."""
    inner_product = F.col("match") if "match" in factor.columns else F.lit(0.0)
    stats = (
        factor.select("*", F.posexplode("loadings").alias("no", "loading"))
        .groupBy("lang", "no")
        .agg(weighted_sum("loadings", "loading", k), F.sum(inner_product))
    )
    gram_matrices = defaultdict(lambda: np.zeros((k, k)))
    inner_products = {}
    for lang, topic_no, gram_row, total in stats.collect():
        gram_matrices[lang][topic_no], inner_products[lang] = gram_row, total
    return gram_matrices, inner_products


def _compute_topic_mixtures(book_factors: DataFrame) -> DataFrame:
    weights = F.zip_with(
        "loadings", "masses", lambda loading, topic_total: loading * topic_total
    )
    book_topics = book_factors.withColumn("whole", array_sum(weights)).select(
        *BOOK, "whole", F.posexplode(weights).alias("topic_no", "part")
    )
    return book_topics.filter("part > 0").select(
        *BOOK, "topic_no", F.expr("part / whole AS share")
    )

"""k-means clustering of each language's books.

All languages are clustered in the same Spark jobs. Centroids have one dimension per word, so they
are kept in a distributed table, ``lang, word, means``, with one array element per cluster.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyglot.functions.arithmetic import sum_where
from tallyglot.functions.vectors import norm, weighted_sum
from tallyglot.operators.joins import RepeatedJoin, attach
from tallyglot.operators.library import BOOK
from tallyglot.operators.ordering import top_k_per_group
from tallyglot.runtime.scratch import materialize, release

# Tolerance for floating-point error when comparing squared distances.
_EPSILON = 1e-12


@dataclass(frozen=True)
class ClusteringResult:
    """The output of ``cluster_books``.

    ``books`` is ``book_id, lang, cluster_no, distance``, with the distance to the cluster centroid.
    ``means`` is ``lang, cluster_no, word, weight`` and ``sizes`` is ``lang, cluster_no, n_books``.
    """

    books: DataFrame
    means: DataFrame
    sizes: DataFrame


def cluster_books(
    book_counts_df: DataFrame,
    k: int = 8,
    max_iterations: int = 10,
    tolerance: float = 0.002,
) -> ClusteringResult:
    """Cluster books by their L2-normalized word count vectors, given materialized counts.

    Each language is seeded with its ``k`` longest books, whose frequencies are the least noisy.
    Clusters are numbered in order of seed book id and ties go to the lowest number, so the result
    is deterministic. Iteration stops when reassigning the books would reduce their sum of squared
    distances by a fraction of at most ``tolerance``.
    """
    books_df = book_counts_df.groupBy(*BOOK).agg(
        F.sum("n").alias("tokens"), norm("n").alias("norm")
    )
    seeds_df = top_k_per_group(
        books_df, ["lang"], [F.desc("tokens"), F.asc("book_id")], k
    )
    seed_window = Window.partitionBy("lang").orderBy("book_id")
    assignments_df = materialize(
        seeds_df.withColumn("cluster_no", F.row_number().over(seed_window) - 1)
    )

    min_distance = F.array_min("distances")
    is_nearest = F.transform(
        "distances", lambda distance: distance <= min_distance + _EPSILON
    )
    nearest_cluster = (
        (F.array_position(is_nearest, True) - 1).cast("int").alias("cluster_no")
    )
    assigned_distance = F.col("distances")[F.col("cluster_no")]
    with (
        RepeatedJoin(book_counts_df, ["book_id"], spread_by=["word"]) as book_join,
        RepeatedJoin(
            book_counts_df, ["lang", "word"], spread_by=["book_id"]
        ) as word_join,
    ):
        centroids_df = _compute_centroids(book_join, assignments_df, k)
        distances_df, to_release = _squared_distances(word_join, centroids_df, k), [
            assignments_df
        ]
        for _ in range(max(max_iterations, 1)):
            release(centroids_df, *to_release)
            assignments_df, to_release = distances_df.select(
                *BOOK, "norm", nearest_cluster
            ), [distances_df]
            centroids_df = _compute_centroids(book_join, assignments_df, k)
            distances_df = _squared_distances(word_join, centroids_df, k)
            clustered_df = distances_df.join(
                assignments_df.select("book_id", "cluster_no"), "book_id"
            )
            cost, reassigned_cost = clustered_df.agg(
                F.sum(assigned_distance), F.sum(min_distance)
            ).first()
            if not cost or cost - reassigned_cost <= tolerance * cost:
                break

    weights_df = centroids_df.select(
        "lang", F.posexplode("means").alias("cluster_no", "weight"), "word"
    )
    return ClusteringResult(
        books=clustered_df.select(
            "book_id", "lang", "cluster_no", F.sqrt(assigned_distance).alias("distance")
        ),
        means=weights_df.filter(F.col("weight") > 0).select(
            "lang", "cluster_no", "word", "weight"
        ),
        sizes=_cluster_sizes(assignments_df),
    )


def _cluster_sizes(assignments_df: DataFrame) -> DataFrame:
    return assignments_df.groupBy("lang", "cluster_no").agg(
        F.count("*").alias("n_books")
    )


def _compute_centroids(
    counts_join: RepeatedJoin, assignments_df: DataFrame, k: int
) -> DataFrame:
    with_sizes_df = attach(
        assignments_df,
        _cluster_sizes(assignments_df),
        ["lang", "cluster_no"],
        spread_by=["book_id"],
    )
    divisors_df = with_sizes_df.select(
        "book_id", "cluster_no", (F.col("norm") * F.col("n_books")).alias("divisor")
    )
    joined_df = counts_join.attach(divisors_df)
    means = F.array(*(sum_where(F.col("cluster_no") == i, "share") for i in range(k)))
    return materialize(
        joined_df.withColumn("share", F.col("n") / F.col("divisor"))
        .groupBy("lang", "word")
        .agg(means.alias("means"))
    )


def _squared_distances(
    counts_join: RepeatedJoin, centroids_df: DataFrame, k: int
) -> DataFrame:
    """Return each book's ``norm`` and squared centroid ``distances``, null for empty clusters."""

    def squared_distance(dot: Column, squared_norm: Column) -> Column:
        value = 1 - 2 * F.coalesce(dot, F.lit(0.0)) / F.col("norm") + squared_norm
        return F.when(squared_norm > 0, F.when(value > _EPSILON, value).otherwise(0.0))

    squared_norms = [F.sum(F.col("means")[i] ** 2) for i in range(k)]
    squared_norms_df = centroids_df.groupBy("lang").agg(
        F.array(*squared_norms).alias("lengths")
    )
    dot_products_df = (
        counts_join.attach(centroids_df, how="left")
        .groupBy(*BOOK)
        .agg(norm("n").alias("norm"), weighted_sum("means", "n", k).alias("dots"))
    )
    distances = F.zip_with("dots", "lengths", squared_distance).alias("distances")
    joined_df = attach(
        dot_products_df, squared_norms_df, ["lang"], spread_by=["book_id"]
    )
    return materialize(joined_df.select(*BOOK, "norm", distances))

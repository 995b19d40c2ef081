"""Compare each author's word usage with the rest of the corpus in the same language.

``author_counts`` are materialized counts keyed by ``lang, author``. Author names are matched
exactly. Books with a null author count toward the language totals but produce no output rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglot.functions.arithmetic import coalesce_zero
from tallyglot.operators.counting import measure, sum_counts
from tallyglot.operators.joins import attach, semi_join
from tallyglot.operators.ranking import top_words
from tallyglot.runtime.scratch import materialize

AUTHOR_KEY = ("lang", "author")

# Chi-squared critical value for one degree of freedom at p = 0.0001.
KEYNESS_THRESHOLD = 15.13


def author_keywords(
    author_counts: DataFrame, min_keyness: float = KEYNESS_THRESHOLD
) -> DataFrame:
    """Find words an author uses significantly more than others do, by log-likelihood ratio."""
    known_author_counts = author_counts.filter(F.col("author").isNotNull())
    word_totals = sum_counts(author_counts, ["lang"]).withColumnRenamed(
        "n", "word_total"
    )
    lang_sizes = author_counts.groupBy("lang").agg(F.sum("n").alias("lang_tokens"))
    author_sizes = attach(
        measure(known_author_counts, AUTHOR_KEY),
        lang_sizes,
        ["lang"],
        spread_by=["author"],
    )
    joined = attach(
        attach(known_author_counts, author_sizes, AUTHOR_KEY, spread_by=["word"]),
        word_totals,
        ["lang", "word"],
    )

    n, tokens = F.col("n"), F.col("tokens")
    n_rest = F.col("word_total") - n
    rest_tokens = F.col("lang_tokens") - tokens
    overall_rate = F.col("word_total") / F.col("lang_tokens")

    def log_likelihood_term(observed: Column, size: Column) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (size * overall_rate))
        ).otherwise(0)

    keyness = 2 * (
        log_likelihood_term(n, tokens) + log_likelihood_term(n_rest, rest_tokens)
    )
    overused = joined.filter(n / tokens > F.try_divide(n_rest, rest_tokens))
    scored = overused.select(
        *AUTHOR_KEY, "word", "n", n_rest.alias("n_rest"), keyness.alias("keyness")
    )
    return scored.filter(F.col("keyness") >= min_keyness)


def compute_style_profiles(
    author_counts: DataFrame, num_markers: int = 50
) -> DataFrame:
    """Compute each author's ``rate`` and z-score for the language's most frequent words.

    The z-scores are computed across authors and form the profile used by Burrows's Delta. ``z`` is
    null for a word that all authors use at the same rate.
    """
    known_author_counts = author_counts.filter(F.col("author").isNotNull())
    markers = materialize(
        top_words(sum_counts(author_counts, ["lang"]), ["lang"], num_markers)
    )
    marker_lists = markers.groupBy("lang").agg(F.collect_list("word").alias("markers"))
    author_markers = attach(
        measure(known_author_counts, AUTHOR_KEY),
        marker_lists,
        ["lang"],
        spread_by=["author"],
    )
    rates = materialize(
        author_markers.select(*AUTHOR_KEY, "tokens", F.explode("markers").alias("word"))
        .join(
            semi_join(known_author_counts, markers, ["lang", "word"]),
            [*AUTHOR_KEY, "word"],
            "left",
        )
        .select(
            *AUTHOR_KEY, "word", (coalesce_zero("n") / F.col("tokens")).alias("rate")
        )
    )
    rate_stats = rates.groupBy("lang", "word").agg(
        F.avg("rate").alias("mean"),
        F.when(F.min("rate") < F.max("rate"), F.stddev_pop("rate")).alias("deviation"),
    )
    z_score = (F.col("rate") - F.col("mean")) / F.col("deviation")
    with_stats = attach(rates, rate_stats, ["lang", "word"], spread_by=["author"])
    return with_stats.select(*AUTHOR_KEY, "word", "rate", z_score.alias("z"))

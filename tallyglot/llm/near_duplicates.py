"""Cluster near-duplicate documents using an exact Jaccard similarity join on word shingles.

Unrelated documents are all at distance 1 from each other and from any pivot, so pivots alone cannot
partition them. Two lossless steps therefore build the initial regions for ``metric_join``:

1. Prune each set that has too many shingles known to appear in no other set.
2. Partition the remaining sets into regions that no link can cross, since two linked sets always
   share one of their rarest shingles (prefix filtering; Chaudhuri et al., 2006).

Neither step creates links. Documents with identical sets are joined as a single weighted node. The
input is scanned more than once, so it should come from a materialized table.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyglot.functions.arithmetic import ceil_div, coalesce_zero
from tallyglot.llm.columns import unique_column_name
from tallyglot.llm.metric_join import REGION_CAPACITY, join_regions
from tallyglot.llm.shingles import shingle_set
from tallyglot.llm.words import SMALL_BATCH_CONF
from tallyglot.operators.graphs import connected_components
from tallyglot.operators.joins import attach
from tallyglot.runtime.scratch import materialize, release
from tallyglot.runtime.session import session_settings

# Every step is materialized, so its shuffle files can be deleted as soon as its output is written.
_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    **SMALL_BATCH_CONF,
}
# Bloom filter size in 64-bit words. Only this filter is broadcast to keep texts out of a shuffle.
_PREFILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two sets of ``shingle_words``-word shingles are linked if their Jaccard similarity is at least
    ``percent``. ``capacity`` is the number of shingles per join task and does not affect results.
    """

    percent: int = 80
    shingle_words: int = 5
    capacity: int = REGION_CAPACITY

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1 or self.capacity < 4:
            raise ValueError(
                "percent must be within 1 to 100, and the sizes must be positive"
            )

    def required_overlap(self, n_shingles: Column) -> Column:
        """Return the minimum number of shingles a set must share with any set it links to."""
        return ceil_div(n_shingles.cast("long") * self.percent, 100)


def cluster_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` for each ``doc_id, text`` row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, including its own,
    and ``n_links`` is the number of other rows it links to directly. Shingles are compared by
    64-bit hash.

    A text that is null or has no words has no shingles or links. Every row is a separate document,
    even if the row or its ID is a duplicate. ``component_id`` is null only if every ID in the
    cluster is null.
    """
    with session_settings(documents.sparkSession, _SPARK_CONF):
        clustered = _assign_clusters(documents, config)
    return clustered.select(
        "row.doc_id",
        "n_shingles",
        F.coalesce("keeper", "row").doc_id.alias("component_id"),
        coalesce_zero("n_links").alias("n_links"),
    )


def remove_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster, and all rows without words."""
    key = unique_column_name(documents, "row")
    with session_settings(documents.sparkSession, _SPARK_CONF):
        linked = _assign_clusters(documents, config).filter(F.col("n_links") > 0)
        key_stats = linked.groupBy(F.col("row").alias(key)).agg(
            F.max(F.col("row") == F.col("keeper")).alias("stays"),
            F.count("*").alias("repeats"),
        )
        duplicate_keys = materialize(
            key_stats.filter(~F.col("stays") | (F.col("repeats") > 1))
        )
    candidates, unmatched = _prefilter_by_key(
        documents.withColumn(key, _row_key()), duplicate_keys, key
    )
    retained = attach(candidates, duplicate_keys.select(key), [key], how="left_anti")
    dedup_keys = duplicate_keys.filter("stays").select(key)
    if not dedup_keys.isEmpty():
        retained = retained.union(
            _deduplicate_by_key(
                attach(candidates, dedup_keys, [key], how="left_semi"), key
            )
        )
    return unmatched.drop(key).union(retained.drop(key))


def _row_key() -> Column:
    """Build a row key that is unique up to exact duplicates and sorts by ``doc_id``, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("text")
    )


def _prefilter_by_key(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys_df`` and rows where it is not.

    Uses a broadcast single-hash Bloom filter, so ``df`` is not shuffled.
    """
    word_col = unique_column_name(df, "sieve_word")
    bits_col = unique_column_name(df, "sieve_bits")
    word_index = F.pmod(F.xxhash64(key), F.lit(_PREFILTER_WORDS)).alias(word_col)
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(key))
    bloom_filter = keys_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias(bits_col))
    joined = df.select("*", word_index).join(
        F.broadcast(bloom_filter), word_col, "left"
    )
    is_hit = coalesce_zero(bits_col).bitwiseAND(bit_mask) != 0
    return joined.filter(is_hit).drop(word_col, bits_col), joined.filter(~is_hit).drop(
        word_col, bits_col
    )


def _deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key. Each task drops its local duplicates before the shuffle."""
    rank_col = unique_column_name(df, "place")
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key).orderBy(key))
    )
    return ranked.filter(F.col(rank_col) == 1).drop(rank_col)


def _assign_clusters(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``row, n_shingles`` for every row, with ``keeper, n_links`` unless it was pruned."""
    texts = documents.select(_row_key().alias("row"), "text")
    # Sample 1.5x the fraction of shingles that a linked set may leave unshared, which is enough to
    # prune nearly every unique text.
    sampled = shingle_set(
        "text", config.shingle_words, 1.5 * (1 - config.percent / 100)
    )
    profiles = materialize(
        texts.select("row", sampled.alias("set")).select("row", "set.*")
    )
    sets = materialize(_find_candidate_sets(profiles, config))

    candidate_keys = sets.filter("may_link").select("row", "node", "copies")
    all_shingles = shingle_set("text", config.shingle_words).shingles.alias("shingles")
    prefiltered, _ = _prefilter_by_key(texts, candidate_keys, "row")
    candidate_texts = _deduplicate_by_key(
        attach(prefiltered, candidate_keys, ["row"]), "row"
    )
    candidates = materialize(candidate_texts.select("node", "copies", all_shingles))
    with_regions = attach(
        candidates, _assign_initial_regions(candidates, config), ["node"]
    )
    links = materialize(join_regions(with_regions, config.percent, config.capacity))
    release(candidates)

    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("partners"))
    components = connected_components(links.select("node", "root"))
    clusters = materialize(
        sets.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "digest",
            "row",
            F.coalesce("component", "node").alias("component"),
            (coalesce_zero("partners") + F.col("copies") - 1).alias("n_links"),
        )
    )
    canonical_rows = clusters.groupBy("component").agg(F.min("row").alias("keeper"))
    clusters = attach(clusters, canonical_rows, ["component"]).select(
        "digest", "keeper", "n_links"
    )
    return attach(
        profiles.drop("shingles"), clusters, ["digest"], spread_by=["row"], how="left"
    )


def _find_candidate_sets(profiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return distinct sets that have multiple ``copies`` or ``may_link``, each with a ``node`` ID."""
    set_hash = F.xxhash64("digest").alias("owner")
    unique_shingle_counts = (
        profiles.select(set_hash, "shingles")
        .select("owner", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("other"))
        .filter(F.col("owner") == F.col("other"))
        .groupBy("owner")
        .agg(F.count("*").alias("n_private"))
    )
    distinct_sets = (
        profiles.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles", set_hash)
        .agg(F.count("*").alias("copies"), F.min("row").alias("row"))
    )
    size = F.col("n_shingles")
    can_reach_threshold = size - coalesce_zero("n_private") >= config.required_overlap(
        size
    )
    has_hash_collision = F.count("*").over(Window.partitionBy("owner")) > 1
    return (
        distinct_sets.join(unique_shingle_counts, "owner", "left")
        .withColumn("may_link", can_reach_threshold | has_hash_collision)
        .filter(F.col("may_link") | (F.col("copies") > 1))
        .select("digest", "row", "copies", "may_link")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _assign_initial_regions(
    candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``node, region`` for sets that share a prefix (rarest) shingle with another set."""
    min_overlap = (
        config.required_overlap(F.size("shingles")).cast("int").alias("required")
    )
    postings = candidates.select(
        "node", min_overlap, F.explode("shingles").alias("shingle")
    )
    shingle_counts = postings.groupBy("shingle").agg(F.count("*").alias("holders"))
    shared_shingles = materialize(shingle_counts.filter(F.col("holders") > 1))
    slack = F.size("rarest_first") - F.col("required")
    prefixes = materialize(
        attach(postings, shared_shingles, ["shingle"])
        .groupBy("node", "required")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias(
                "rarest_first"
            )
        )
        .filter(slack >= 0)
        .select(
            "node",
            F.explode(F.slice("rarest_first.shingle", 1, slack + 1)).alias("shingle"),
        )
    )
    min_nodes = prefixes.groupBy("shingle").agg(F.min("node").alias("leader"))
    edges = attach(prefixes, min_nodes, ["shingle"]).filter(
        F.col("node") != F.col("leader")
    )
    regions = connected_components(edges.select("node", "leader").distinct())
    release(shared_shingles, prefixes)
    return regions.withColumnRenamed("component", "region")

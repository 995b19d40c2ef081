"""Compare the Jaccard similarity join with a brute-force all-pairs comparison, using synthetic texts."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyglot.llm import region_join
from tallyglot.llm.metric_join import join_regions
from tallyglot.llm.near_duplicates import (
    SimilarityConfig,
    cluster_near_duplicates,
    remove_near_duplicates,
)
from tallyglot.runtime.session import create_local_df
from tests.llm.support import (
    create_documents_df,
    ascii_lower,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support.frames import collect_sorted_rows

SHINGLE_SETS_SCHEMA = (
    "region bigint, node bigint, copies bigint, shingles array<bigint>"
)


def shingles(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}


def find_similar_pairs(sets, threshold_percent=80):
    return [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_percent * (len(a) + len(b) - overlap)
    ]


def find_connected_components(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for member in merged:
                components[member] = merged
    return components


def brute_force_near_duplicates(rows, threshold_percent):
    sets = [shingles(text) for _, text in rows]
    pairs = find_similar_pairs(sets, threshold_percent)
    degrees = Counter(itertools.chain(*pairs))
    member_ids = [
        {rows[i][0] for i in members} - {None}
        for members in find_connected_components(len(rows), pairs)
    ]
    return Counter(
        (doc_id, len(sets[i]), min(member_ids[i], default=None), degrees[i])
        for i, (doc_id, _) in enumerate(rows)
    )


def apply_random_edits(rng, tokens, n_edits):
    tokens = list(tokens)
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.random()}"
    return tokens


def corpus():
    """Build rows with near-duplicates, sliding windows, a shared passage, borderline pairs and edge cases."""
    rng, texts = random.Random(11), []
    for length, n_variants in [(150, 60), (40, 8), (300, 5)]:
        base = generate_random_words(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randrange(5)) for _ in range(n_variants)
        ]
    long_text = generate_random_words(rng, 900)
    shared_passage = generate_random_words(rng, 60)
    texts += [long_text[start : start + 100] for start in range(0, 800, 9)]
    texts += [
        shared_passage + generate_random_words(rng, rng.randrange(25))
        for _ in range(30)
    ]
    for prefix_length, full_length in [(8, 9), (7, 8), (84, 104), (83, 104)]:
        base = generate_random_words(rng, full_length)
        texts += [base[:prefix_length], base]
    doc_ids = rng.sample(range(10, 9000), len(texts))
    rows = [(doc_id, " ".join(tokens)) for doc_id, tokens in zip(doc_ids, texts)]
    edge_cases = [(1, None), (2, None), (3, ""), (4, " \n")]
    edge_cases += [(5, "Two words"), (-6, "two\tWORDS "), (7, "two")]
    return [
        *rows,
        *edge_cases,
        rows[0],
        (None, rows[70][1]),
        (None, "É x"),
        (8, "é x"),
        (7, "other text"),
    ]


def make_overlapping_sets(count, step):
    return [set(range(start * step, start * step + 50)) for start in range(count)]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(percent=55), SimilarityConfig(100)],
)
def test_clusters_and_link_counts_match_brute_force(spark, similarity):
    rows = corpus()
    clusters_df = cluster_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows)), similarity
    )
    assert Counter(collect_sorted_rows(clusters_df)) == brute_force_near_duplicates(
        rows, similarity.percent
    )


def test_oversized_regions_are_split_or_tiled_without_losing_links(shuffling_spark):
    rng = random.Random(12)
    dense_cluster = [
        {
            *rng.sample(range(5000, 5050), 50 - n_replaced),
            *rng.sample(range(9000, 9100), n_replaced),
        }
        for n_replaced in rng.choices(range(6), k=90)
    ]
    sets = make_overlapping_sets(90, 3) + dense_cluster
    rows = [
        (i // 90, i, 1 + i % 3, sorted(shingle_set))
        for i, shingle_set in enumerate(sets)
    ]
    actual = collect_sorted_rows(
        join_regions(
            create_local_df(shuffling_spark, SHINGLE_SETS_SCHEMA, rows),
            80,
            capacity=1500,
        )
    )

    pairs = find_similar_pairs(sets)
    link_counts = Counter()
    expected = Counter()
    for node, _, n_links in actual:
        link_counts[node] += n_links
    for src, dst in pairs:
        expected.update({src: rows[dst][2], dst: rows[src][2]})
    assert link_counts == expected
    assert find_connected_components(
        len(sets), [row[:2] for row in actual]
    ) == find_connected_components(len(sets), pairs)


def test_dense_cluster_is_linked_without_pairwise_comparison(spark):
    # Each set is at Jaccard distance 0.09 from the shared shingles and 0.17 from every other set.
    shingles_expr = (
        "concat(sequence(1L, 40L), sequence(-4 * id - 4, -4 * id - 1)) AS shingles"
    )
    sets_df = spark.range(30_000).selectExpr(
        "0L AS region", "id AS node", "1L AS copies", shingles_expr
    )
    result_df = join_regions(sets_df, 80, capacity=10_000)
    stats = result_df.selectExpr(
        "count(*)", "count(DISTINCT root)", "min(n_links)"
    ).first()
    assert stats == (30_000, 1, 29_999)


def test_pivots_prune_most_comparisons_within_task(monkeypatch):
    sets = make_overlapping_sets(600, 1)
    comparison_counts = []
    original_overlaps = region_join._overlaps

    def spy_overlaps(left, right):
        comparison_counts.append(len(left) * len(right))
        return original_overlaps(left, right)

    monkeypatch.setattr(region_join, "_overlaps", spy_overlaps)
    zeros = np.zeros(len(sets), np.int64)
    columns = {
        "node": range(600),
        "copies": zeros + 1,
        "shingles": list(map(sorted, sets)),
    }
    result = region_join.join_region(
        pa.table({**columns, "apart": zeros, "level": zeros}), 80
    )
    assert dict(enumerate(result["n_links"].to_pylist())) == Counter(
        sum(find_similar_pairs(sets), ())
    )
    assert sum(comparison_counts) < len(sets) ** 2 / 2


def test_compares_very_long_texts_without_truncation(spark):
    tokens = [f"w{i}" for i in range(400_004)]
    rows = [(1, tokens), (2, tokens[:320_004]), (3, tokens[80_001:])]
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, [(i, " ".join(t)) for i, t in rows])
    )
    assert collect_sorted_rows(clusters_df) == [
        (1, 400_000, 1, 1),
        (2, 320_000, 1, 1),
        (3, 319_999, 3, 0),
    ]


def test_deduplication_keeps_one_row_per_cluster(shuffling_spark):
    base = " ".join(generate_random_words(random.Random(13), 60))
    expected_rows = [
        (None, "alone"),
        (1, None),
        (1, None),
        (2, ""),
        (3, base),
        (7, "twice"),
    ]
    duplicate_rows = [
        (3, base),
        (4, f"{base} more"),
        (None, base.upper()),
        (7, "twice"),
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(shuffling_spark, duplicate_rows + expected_rows)
    )
    deduplicated_df = remove_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert (
        collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == expected_rows
    )


def test_empty_table_has_no_clusters(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).isEmpty()

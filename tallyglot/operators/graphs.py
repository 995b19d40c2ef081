"""Graph algorithms on tables of edges. Each pass is written to scratch space to cut the lineage."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglot.functions.text import words
from tallyglot.operators.joins import attach, symmetrize_pairs, fits_broadcast
from tallyglot.operators.matrices import CELLS_PER_BLOCK, SparseMatrix, assign_word_ids
from tallyglot.runtime.scratch import materialize, release

# The most edges that one task holds in memory while it looks for components.
EDGES_PER_CHUNK = 1_000_000
# The neighbors of all words are cut into pages of about this size, each the work of one task.
NEIGHBORS_PER_PAGE = CELLS_PER_BLOCK


def connected_components(
    edges: DataFrame, chunk_edges: int = EDGES_PER_CHUNK
) -> DataFrame:
    """``node, component`` for a table of two ``bigint`` ends; a component is its lowest node.

    Each pass shuffles the edges by node, lets every task merge what it sees connected, and goes on
    with the smaller graph of the merged nodes. Merged nodes are named by a fresh hash order each
    time, which shrinks even a long chain by a constant factor per pass (randomized contraction;
    Bögeholz, Brand and Todor, 2020). The passes end when the graph is down to a single chunk.
    """
    parents = []
    edges = materialize(edges.toDF("node", "other"))
    while edges.count() > chunk_edges:
        arcs = symmetrize_pairs(edges, "node", "other").hint("rebalance", "node")
        ordered = arcs.sortWithinPartitions("node")
        order = partial(F.xxhash64, F.lit(len(parents)))
        roots = materialize(_find_local_components(ordered, order, chunk_edges))
        release(edges)
        first_root = F.min_by("root", "priority").alias("parent")
        parent = materialize(roots.groupBy("node").agg(first_root))
        disputed = attach(roots, parent, ["node"]).where(
            F.col("root") != F.col("parent")
        )
        edges = materialize(
            disputed.select("root", "parent").distinct().toDF("node", "other")
        )
        release(roots)
        parents.append(parent)

    roots = materialize(_find_local_components(edges.coalesce(1), F.col, chunk_edges))
    labels = roots.select("node", F.col("root").alias("parent"))
    if not parents:
        return labels.toDF("node", "component")
    for parent in reversed(parents):
        lifted = attach(parent, labels.toDF("parent", "label"), ["parent"], how="left")
        labels = materialize(
            lifted.select("node", F.coalesce("label", "parent").alias("parent"))
        )
    lowest = labels.groupBy("parent").agg(F.min("node").alias("component"))
    return attach(labels, lowest, ["parent"], spread_by=["node"]).select(
        "node", "component"
    )


def _find_local_components(
    edges: DataFrame, order: Callable[[str], Column], chunk_edges: int
) -> DataFrame:
    """For each chunk of edges, point its nodes to the ``root`` of their component in the chunk."""

    def merge(chunk: pd.DataFrame) -> pd.DataFrame:
        ends = np.concatenate([chunk["node"], chunk["other"]])
        nodes, seen_at, index = np.unique(ends, return_index=True, return_inverse=True)
        priority = np.concatenate([chunk["node_priority"], chunk["other_priority"]])[
            seen_at
        ]
        order = np.argsort(priority, kind="stable")
        left, right = np.split(np.argsort(order)[index], 2)
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root[root] != root).any():
                root = root[root]
        nodes, priority = nodes[order], priority[order]
        return pd.DataFrame(
            {"node": nodes, "root": nodes[root], "priority": priority[root]}
        )

    def merge_chunks(batches):
        pending, size = [], 0
        for batch in batches:
            pending.append(batch)
            size += len(batch)
            if size >= chunk_edges:
                yield merge(pd.concat(pending))
                pending, size = [], 0
        if size:
            yield merge(pd.concat(pending))

    arranged = edges.withColumns(
        {f"{end}_priority": order(end) for end in ("node", "other")}
    )
    return arranged.mapInPandas(
        merge_chunks, "node bigint, root bigint, priority bigint"
    )


def build_cooccurrence_edges(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """How often two different words are adjacent in a line once its stop words are dropped."""
    content = _extract_content_words(
        lines.where(F.col("text") != ""), stop_words.select("lang", "word")
    )
    following = F.slice("words", 2, F.size("words"))
    pairs = content.select(
        "lang", F.inline(F.arrays_zip("words", following)).alias("word", "next")
    )
    return (
        pairs.where(F.col("word") != F.col("next"))
        .groupBy(
            "lang",
            F.least("word", "next").alias("word"),
            F.greatest("word", "next").alias("other"),
        )
        .agg(F.count("*").alias("weight"))
    )


def _extract_content_words(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``lang, words`` of each line without its stop words. Words never leave their line's row."""
    if not fits_broadcast(stop_words):
        lists = stop_words.groupBy("lang").agg(F.collect_set("word").alias("listed"))
        with_lists = attach(
            lines, lists, ["lang"], spread_by=["book_id", "line_no"], how="left"
        )
        listed = F.coalesce("listed", F.array())
        unlisted = F.filter(words("text"), lambda word: ~F.array_contains(listed, word))
        return with_lists.select("lang", unlisted.alias("words"))

    # Lists of broadcast size become one hash set. An entry with a space can match no word.
    entry = F.regexp_replace(F.concat_ws(" ", "word", "lang"), r"[\\'{]", r"\\$0")
    entries = stop_words.where(~F.col("word").contains(" ")).select(entry).collect()
    members = ", ".join(f"'{text}'" for (text,) in {("",), *entries})
    unlisted = (
        f"filter(words, word -> concat_ws(' ', word, lang) NOT IN ({members})) AS words"
    )
    return lines.select("lang", words("text").alias("words")).selectExpr(
        "lang", unlisted
    )


def compute_textrank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """The TextRank ``score`` of each word in undirected ``lang, word, other, weight`` links.

    Scores start at 1 and keep that average. The links are laid out once as pages of neighbors, so
    an iteration shuffles only scores, and the pages of a well-connected word go to many tasks.
    """
    arcs = symmetrize_pairs(materialize(links), "word", "other")
    nodes, seed = assign_word_ids(
        arcs.groupBy("lang", "word").agg(F.sum("weight").alias("strength"))
    )
    ends = (F.xxhash64(F.lit(seed), end) for end in ("word", "other"))
    cells = arcs.select("lang", *ends, "weight").toDF("lang", "row", "column", "value")
    pages = SparseMatrix(cells, NEIGHBORS_PER_PAGE)

    scores = nodes.withColumn("score", F.lit(1.0))
    stored = []
    for _ in range(iterations):
        share = F.array(F.col("score") / F.col("strength")).alias("share")
        shares = materialize(scores.select("lang", "id", share))
        release(*stored)
        stored = [shares]
        received = pages.times(shares, "share", 1).join(
            nodes.hint("shuffle_hash"), ["lang", "id"]
        )
        scores = received.withColumn(
            "score", 1 - damping + damping * F.col("product")[0]
        )
    return scores.select("lang", "word", "score")

"""Predefined queries that apply each operator to a full table and summarise the result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglot.llm.columns import WORD_PATTERN
from tallyglot.llm.decontamination import find_contamination
from tallyglot.llm.exact_search import quantize, top_inner_products
from tallyglot.llm.html_extraction import extract_articles
from tallyglot.llm.license_templates import LICENSE_NAMES
from tallyglot.llm.licenses import scan_licenses
from tallyglot.llm.lm_scoring import fit_masked_model, score_documents
from tallyglot.llm.near_duplicates import cluster_near_duplicates
from tallyglot.llm.packing import pack_documents
from tallyglot.llm.tables import read_table
from tallyglot.llm.toxicity import fit_toxicity, is_held_out, score_toxicity

_WORDS_SQL = f"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '{WORD_PATTERN}')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents
),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
item_windows AS (
    SELECT item_id, unnest([array_to_string(words[i:i + size - 1], ' ')
                            FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM items WHERE size > 0
),
doc_windows AS (
    SELECT row_no, size, unnest(range(1, len(words) - size + 2)) AS first,
           unnest([array_to_string(words[i:i + size - 1], ' ')
                   FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM items WHERE size > 0)
),
hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT row_no, item_id, unnest(range(first, first + size)) AS place
          FROM doc_windows JOIN item_windows USING (phrase))
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and checksum."""
    packed = pack_documents(read_table(spark, data_dir, "documents"))
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the labels and return each document's toxicity score and toxic spans."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a 5-gram Jaccard threshold of 0.8."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page using per-host wrapper induction."""
    articles = extract_articles(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-log-likelihood under a masked model fitted to the corpus."""
    documents = read_table(spark, data_dir, "documents")
    return score_documents(documents, fit_masked_model(documents))


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding by fixed-point inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and where it mentions the three base licences."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    base_matches = F.filter(
        "matches", lambda match: match.template < len(LICENSE_NAMES)
    )

    def format_labels(labels: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("matches.label").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )

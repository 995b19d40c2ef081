"""Score documents by masked pseudo-log-likelihood (Salazar et al., 2020).

A window network predicts each word from its left and right context, and a document's score is the
sum of those conditional log-probabilities. The whole model is trained on the full corpus:

- The vocabulary contains every word that reaches a minimum count, so it grows with the corpus.
- Out-of-vocabulary words are predicted as "rare", then scored by a byte bigram model fitted on all
  rare words. Every word therefore has a probability, and gibberish has a low one.
- Each task trains a model replica on its own partition, and Spark averages the replicas. Tasks read
  the averaged updates from scratch storage, so the driver never holds the weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglot.llm.columns import sanitize_text
from tallyglot.llm.lexicon import UNKNOWN_WORD_ID, Lexicon
from tallyglot.llm.matrix_rows import add_to_rows
from tallyglot.llm.window_network import WindowNetwork
from tallyglot.llm.window_passes import PassRunner, TrainingBatch
from tallyglot.llm.words import (
    SMALL_BATCH_CONF,
    TokenizedTexts,
    pieces,
    strings_to_buffers,
)
from tallyglot.runtime.scratch import materialize, scratch_scope, get_materialized_uri
from tallyglot.runtime.session import session_settings

RARE = UNKNOWN_WORD_ID
_BYTES_OF_COUNTS = 16 << 20
_COUNTS_PER_BATCH = 1 << 16
_STEPS_AHEAD = 16
_ROWS_PER_BLOCK = 2048
_TASKS_PER_MEAN = 512
_CHANGES = "layer long, first long, share long, uses binary, changes binary"
# Per-row optimizer state. Both fields share one record so that a step fetches them together.
_ROW_HISTORY = np.dtype([("squares", np.float32), ("uses", np.uint32)])


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and training hyperparameters.

    Documents are split across ``cycles`` training rounds, and the replicas are averaged after each
    round. Every word of every document is a prediction target once. Words seen fewer than
    ``min_count`` times train the model's handling of out-of-vocabulary words.
    """

    min_count: int = 5
    radius: int = 2
    embedding_size: int = 16
    hidden_size: int = 32
    cycles: int = 3
    batch_size: int = 1024
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A trained masked language model. Word ``i`` of ``vocabulary`` has word ID ``i + 1``.

    The weights are initialized from ``seed``, then updated from the scratch tables whose URIs are
    listed in ``changes``.
    """

    vocabulary: pa.Array
    spelling: np.ndarray
    network: WindowNetwork
    seed: int
    changes: tuple[str, ...] = ()

    @cached_property
    def weights(self) -> np.ndarray:
        """All model weights, loaded lazily in the process that first accesses them."""
        weights = self.network.initial_weights(self.seed)
        layers = self.network.layers(weights)
        for block in (block for uri in self.changes for block in _read_blocks(uri)):
            uses, deltas = _decode_block(block["uses"], block["changes"])
            add_to_rows(
                layers[block["layer"]], block["first"] + np.flatnonzero(uses), deltas
            )
        return weights

    @cached_property
    def _lexicon(self) -> Lexicon:
        return Lexicon(self.vocabulary)

    def numbers(self, words: TokenizedTexts) -> np.ndarray:
        """Return the word ID of each word."""
        return self._lexicon.numbers(words.strings())

    def log_probabilities(self, words: TokenizedTexts) -> np.ndarray:
        """Return the log-probability of each word, given its left and right context."""
        strings = words.strings()
        word_ids = self._lexicon.numbers(strings)
        rare_indices = np.flatnonzero(word_ids == RARE)
        log_probs = np.zeros(len(word_ids))
        bigrams, word_idx = _byte_pairs(strings.take(rare_indices))
        log_probs[rare_indices] = np.bincount(
            word_idx, self.spelling[bigrams], len(rare_indices)
        )
        contexts = self.network.contexts(word_ids, words.text_numbers)
        return log_probs + self.network.log_probabilities(
            self.weights, contexts, word_ids
        )


def fit_masked_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaskedLanguageModel:
    """Train a model on the ``text`` column. Null texts are ignored; duplicates count each time.

    If the corpus has no words, the model reduces to a uniform distribution over bytes. The weights
    depend on how the input is partitioned, but are not affected by task retries.
    """
    spark = documents.sparkSession
    texts = documents.select(sanitize_text("text").alias("text"))
    with scratch_scope(spark), session_settings(spark, SMALL_BATCH_CONF):
        # Larger partitions let each task pre-aggregate more word counts before the shuffle.
        coalesced = texts.coalesce(spark.sparkContext.defaultParallelism)
        partial_counts = coalesced.mapInArrow(_count_words, "word string, n long")
        word_counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
        )
        is_rare = F.col("n") < config.min_count
        frequent_words = word_counts.filter(~is_rare).toArrow()
        bigrams = _count_byte_bigrams(word_counts.filter(is_rare))

    frequent_words = frequent_words.sort_by(
        [("n", "descending"), ("word", "ascending")]
    )
    vocabulary = frequent_words["word"].cast(pa.large_string()).combine_chunks()
    # Every word is preceded by byte 0, so row 0 of the bigram table sums to the rare word count.
    frequencies = np.append(bigrams[0].sum(), frequent_words["n"].to_numpy())
    sizes = (config.radius, config.embedding_size, config.hidden_size)
    network = WindowNetwork(frequencies, *sizes)
    byte_log_probs = np.log(
        (bigrams + 0.1) / (bigrams + 0.1).sum(axis=1, keepdims=True)
    ).ravel()
    model = MaskedLanguageModel(vocabulary, byte_log_probs, network, config.seed)
    # Sending back a replica's updates is expensive, so train only one replica per core per cycle.
    num_replicas = spark.sparkContext.defaultParallelism
    for cycle in range(config.cycles):
        cycle_texts = texts.filter(
            F.pmod(F.xxhash64("text"), F.lit(config.cycles)) == cycle
        )
        model = _train_cycle(cycle_texts, num_replicas, model, config, cycle)
    return model


def score_documents(documents: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Return ``doc_id, n_words, log_likelihood, perplexity`` for each ``doc_id, text`` row.

    ``log_likelihood`` is summed over all words, and ``perplexity`` is
    ``exp(-log_likelihood / n_words)``. A text that is null or has no words gets a word count and
    log-likelihood of 0 and a null perplexity. Duplicate rows and null IDs are scored normally.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pieces(batch["text"]):
                words = TokenizedTexts(batch["text"][chunk])
                log_likelihoods = words.sum_by_text(
                    broadcast_model.value.log_probabilities(words)
                )
                columns = [batch["doc_id"][chunk], words.counts, log_likelihoods]
                yield pa.record_batch(
                    columns, names=["doc_id", "n_words", "log_likelihood"]
                )

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    scored = texts.mapInArrow(
        score_partition, "doc_id long, n_words long, log_likelihood double"
    )
    return scored.withColumn(
        "perplexity", F.exp(-F.try_divide("log_likelihood", "n_words"))
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts, pre-aggregated in a bounded buffer.

    The per-row cost is much higher in Spark than in Arrow, so counts are merged here first.
    """
    buffered = []
    for batch in batches:
        for chunk in pieces(batch["text"]):
            counts = (
                TokenizedTexts(batch["text"][chunk])
                .strings()
                .cast(pa.string())
                .value_counts()
            )
            buffered.append(pa.table(counts.flatten(), names=["word", "n"]))
            if sum(table.nbytes for table in buffered) > _BYTES_OF_COUNTS:
                buffered = [_merge_counts(buffered)]
                if buffered[0].nbytes > _BYTES_OF_COUNTS // 2:
                    yield from buffered.pop().to_batches(_COUNTS_PER_BATCH)
    if buffered:
        yield from _merge_counts(buffered).to_batches(_COUNTS_PER_BATCH)
    # The Python worker is reused, so free Arrow's merge memory before it loads the weights.
    pa.default_memory_pool().release_unused()


def _merge_counts(tables: list[pa.Table]) -> pa.Table:
    merged = (
        pa.concat_tables(tables)
        .group_by("word", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return pa.table({"word": merged["word"], "n": merged["n_sum"]})


def _byte_pairs(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte bigrams of zero-delimited words as 16-bit codes, and their word indices."""
    data, offsets = strings_to_buffers(words)
    padded = np.insert(data, offsets, 0).astype(np.int32)
    return padded[:-1] << 8 | padded[1:], np.repeat(
        np.arange(len(words)), np.diff(offsets) + 1
    )


def _count_byte_bigrams(word_counts: DataFrame) -> np.ndarray:
    """Return a 256 x 256 matrix of byte bigram counts from ``word, n`` rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << 16)
        for batch in batches:
            bigrams, word_idx = _byte_pairs(batch["word"])
            totals += np.bincount(bigrams, batch["n"].to_numpy()[word_idx], len(totals))
        seen = np.flatnonzero(totals)
        yield pa.record_batch({"pair": seen, "n": totals[seen]})

    partial_counts = word_counts.mapInArrow(count_partition, "pair long, n double")
    counts = partial_counts.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        counts["pair"].to_numpy(), counts["n"].to_numpy(), 1 << 16
    ).reshape(256, 256)


def _train_cycle(
    texts: DataFrame,
    copies: int,
    model: MaskedLanguageModel,
    config: TrainingConfig,
    cycle: int,
) -> MaskedLanguageModel:
    """Run row-wise Adagrad in each task and return the model with the averaged updates applied.

    A task's update to a row is weighted by the number of its steps that used the row, so tasks
    that never saw a word do not affect that word's parameters.
    """
    broadcast_model = texts.sparkSession.sparkContext.broadcast(model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        replica = replace(broadcast_model.value)
        rng = np.random.default_rng([config.seed, cycle, partition_id])
        network = replica.network
        layers = network.layers(replica.weights)
        states = [
            np.full(len(layer), np.array((1, 0), _ROW_HISTORY)) for layer in layers
        ]
        runner = PassRunner(layers)
        for minibatch in _steps(batches, replica, config, rng):
            for i, rows, gradients in runner.slopes(minibatch):
                _adagrad_step(
                    layers[i], states[i], rows, gradients, config.learning_rate
                )
        # Reload the initial weights instead of keeping a copy in memory throughout training.
        replica = replace(replica)
        for i, initial_layer in enumerate(network.layers(replica.weights)):
            for start in range(0, len(initial_layer), _ROWS_PER_BLOCK):
                uses = states[i]["uses"][start : start + _ROWS_PER_BLOCK].astype(
                    np.int64
                )
                if len(rows := start + np.flatnonzero(uses)):
                    deltas = layers[i].take(rows, axis=0) - initial_layer.take(
                        rows, axis=0
                    )
                    yield _encode_block(
                        i, start, partition_id // _TASKS_PER_MEAN, uses, deltas
                    )

    updates = texts.coalesce(copies).mapInArrow(train_partition, _CHANGES)
    averaged = updates.groupBy("layer", "first", "share").applyInArrow(
        _average_updates, _CHANGES
    )
    if copies > _TASKS_PER_MEAN:
        averaged = averaged.groupBy("layer", "first").applyInArrow(
            _average_updates, _CHANGES
        )
    averaged = materialize(averaged)
    broadcast_model.destroy()
    return replace(model, changes=(*model.changes, get_materialized_uri(averaged)))


def _adagrad_step(
    layer: np.ndarray,
    state: np.ndarray,
    rows: np.ndarray | slice,
    gradients: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply one Adagrad step to ``rows``, accumulating use counts and mean squared gradients."""
    is_slice = isinstance(rows, slice)
    row_state = state[rows] if is_slice else state.take(rows)
    squares = row_state["squares"]
    uses = row_state["uses"]
    accum = np.einsum("ij,ij->i", gradients, gradients)
    accum /= gradients.shape[1]
    accum += squares
    squares[:] = accum
    uses += 1
    if not is_slice:
        state.put(rows, row_state)
    gradients *= np.divide(-learning_rate, np.sqrt(accum, out=accum), out=accum)[
        :, None
    ]
    add_to_rows(layer, rows, gradients)


def _read_blocks(uri: str) -> Iterator[dict]:
    filesystem, directory = fs.FileSystem.from_uri(uri)
    for file_info in filesystem.get_file_info(fs.FileSelector(directory)):
        if file_info.base_name.startswith("part-"):
            with pq.ParquetFile(file_info.path, filesystem=filesystem) as parquet_file:
                for batch in parquet_file.iter_batches(16, use_threads=False):
                    yield from batch.to_pylist()


def _steps(
    batches: Iterator[pa.RecordBatch],
    model: MaskedLanguageModel,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[TrainingBatch]:
    """Yield shuffled training minibatches.

    Several are prepared at once, as preparation and training evict each other from the CPU cache.
    """
    batch_size = config.batch_size
    for batch in batches:
        for chunk in pieces(batch["text"]):
            words = TokenizedTexts(batch["text"][chunk])
            word_ids = model.numbers(words)
            contexts = model.network.contexts(word_ids, words.text_numbers)
            order = rng.permutation(len(word_ids))
            for start in range(0, len(order), batch_size * _STEPS_AHEAD):
                indices = order[start : start + batch_size * _STEPS_AHEAD]
                inputs, targets = contexts.take(indices, axis=0), word_ids.take(indices)
                slices = [
                    slice(i, i + batch_size) for i in range(0, len(indices), batch_size)
                ]
                yield from [model.network.step(inputs[s], targets[s]) for s in slices]


def _average_updates(group: pa.Table) -> pa.Table:
    encoded = zip(group["uses"], group["changes"])
    blocks = [
        _decode_block(uses.as_buffer(), deltas.as_buffer()) for uses, deltas in encoded
    ]
    total_uses = sum(uses for uses, _ in blocks)
    mean_deltas = np.zeros((len(total_uses), blocks[0][1].shape[1]))
    for uses, deltas in blocks:
        rows = np.flatnonzero(uses)
        mean_deltas[rows] += deltas * (uses[rows] / total_uses[rows])[:, None]
    layer = group["layer"][0].as_py()
    first_row = group["first"][0].as_py()
    return pa.table(
        _encode_block(layer, first_row, 0, total_uses, mean_deltas[total_uses > 0])
    )


def _encode_block(
    layer: int, first: int, share: int, uses: np.ndarray, changes: np.ndarray
) -> pa.RecordBatch:
    """Serialize the update to a block of a layer's rows, starting at row ``first``.

    ``uses`` holds a use count for every row; ``changes`` holds deltas for the used rows only.
    """
    payload = {
        "uses": [uses.tobytes()],
        "changes": [changes.astype(np.float16).tobytes()],
    }
    return pa.record_batch(
        {"layer": [layer], "first": [first], "share": [share], **payload}
    )


def _decode_block(uses: bytes, changes: bytes) -> tuple[np.ndarray, np.ndarray]:
    counts = np.frombuffer(uses, np.int64)
    return counts, np.frombuffer(changes, np.float16).reshape(
        np.count_nonzero(counts), -1
    )

"""Pack documents into fixed-length token sequences by concatenating and chunking.

The first pass tokenizes the documents and stores each with its offset within its partition (block).
Prefix sums over the block totals give each block's offset in one global token stream, which the
second pass splits into sequences. Only the totals are shuffled, and because the offsets are
materialized with the token IDs, losing an executor cannot change them.

Token IDs are stored as binary strings of little-endian unsigned 32-bit integers.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyglot.functions.arithmetic import floor_div
from tallyglot.llm.columns import sanitize_text
from tallyglot.llm.token_ids import Encoder, read_tokenizer
from tallyglot.llm.words import buffers_to_strings
from tallyglot.operators.joins import attach
from tallyglot.runtime.scratch import materialize

ID_BYTES = 4
SEQUENCE_TOKENS = 2048
_ENCODED_SCHEMA = (
    "doc_id long, block int, block_offset long, doc_tokens long, ids binary"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    separator_id: int = 1,
) -> DataFrame:
    """Split ``doc_id, text`` rows at sequence boundaries and return one row per segment.

    The columns are ``doc_id``, ``start`` (the segment's token offset in the document), ``length``,
    ``ids``, ``doc_tokens`` (including the document's trailing separator), ``sequence_id`` and
    ``offset``. Sequence IDs are consecutive from 0, and every sequence but the last is full.

    A null or empty text yields only the separator. Duplicate rows and null IDs are packed normally,
    a long text spans as many sequences as it needs, and empty input produces no rows.
    """
    encoded = materialize(
        _encode_blocks(documents, read_tokenizer(tokenizer_file), separator_id)
    )
    totals = encoded.groupBy("block").agg(F.sum("doc_tokens").alias("tokens"))
    block_start = F.sum("tokens").over(Window.orderBy("block")) - F.col("tokens")
    joined = attach(
        encoded, totals.select("block", block_start.alias("block_start")), ["block"]
    )

    doc_start = F.col("block_start") + F.col("block_offset")
    doc_end = doc_start + F.col("doc_tokens")
    seq_ids = F.sequence(
        floor_div(doc_start, sequence_tokens), floor_div(doc_end - 1, sequence_tokens)
    )
    seq_start = F.col("sequence_id") * sequence_tokens
    segment_start = F.greatest(doc_start, seq_start)
    start = segment_start - doc_start
    length = F.least(doc_end, seq_start + sequence_tokens) - segment_start
    ids = F.substring(
        "ids", (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
    )
    return joined.withColumn("sequence_id", F.explode(seq_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
        "doc_tokens",
        "sequence_id",
        (segment_start - seq_start).alias("offset"),
    )


def assemble_sequences(
    packed: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, padding_id: int = 0
) -> DataFrame:
    """Return ``sequence_id, n_tokens, ids, boundaries`` per sequence, with ``ids`` right-padded."""
    segment = F.struct("offset", "length", "doc_id", "start", "ids")
    grouped = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(segment)).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padding = F.lit(padding_id.to_bytes(ID_BYTES, "little"))
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.rpad(ids, sequence_tokens * ID_BYTES, padding).alias("ids"),
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _encode_blocks(
    documents: DataFrame, tokenizer_definition: str, separator_id: int
) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens_emitted = None, 0
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_definition)
            for chunk, ids, offsets in encoder.encode(batch["text"]):
                ids = np.insert(ids, offsets[1:], separator_id).astype(
                    "<u4", copy=False
                )
                offsets = offsets + np.arange(len(offsets))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "block": np.full(
                            len(offsets) - 1, TaskContext.get().partitionId(), "i4"
                        ),
                        "block_offset": tokens_emitted + offsets[:-1],
                        "doc_tokens": np.diff(offsets),
                        "ids": buffers_to_strings(ids, ID_BYTES * offsets).cast(
                            pa.binary()
                        ),
                    }
                )
                tokens_emitted += offsets[-1]
            pa.default_memory_pool().release_unused()

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(encode_partition, _ENCODED_SCHEMA)

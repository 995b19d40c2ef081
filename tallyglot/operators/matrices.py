"""Per-language sparse matrices, partitioned once for repeated multiplication."""

import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglot.functions.vectors import weighted_sum
from tallyglot.runtime.scratch import materialize, release, get_materialized_uri

CELLS_PER_BLOCK = 2_000_000
_BLOCK_ARRAY_DTYPES = {
    "rows": "int64",
    "columns": "int64",
    "row_at": "int32",
    "column_at": "int32",
    "values": "float64",
}


class SparseMatrix:
    """A block-partitioned matrix built from materialized ``lang, row, column, value`` entries.

    Row and column IDs are ``bigint``. Entries are range-partitioned into blocks of similar size,
    so a long row can span several blocks. Blocks are never reshuffled: a multiplication shuffles
    about one partial sum per row, regardless of the number of entries.
    """

    def __init__(self, entries: DataFrame, block_size: int = CELLS_PER_BLOCK):
        def pack_blocks(batches):
            if not (batches := list(batches)):
                return
            table = pa.Table.from_batches(batches)
            for lang in pc.unique(table["lang"]).drop_null():
                block = table.filter(pc.equal(table["lang"], lang))
                row_idx, rows = pd.factorize(block["row"].to_numpy())
                col_idx, columns = pd.factorize(block["column"].to_numpy())
                arrays = [rows, columns, row_idx, col_idx, block["value"].to_numpy()]
                packed = {
                    name: [array.astype(dtype).tobytes()]
                    for (name, dtype), array in zip(_BLOCK_ARRAY_DTYPES.items(), arrays)
                }
                yield pa.record_batch({"lang": [lang.as_py()], **packed})

        parallelism = entries.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, -(-entries.count() // block_size))
        partitioned = entries.repartitionByRange(
            num_partitions, "lang", "row", "column"
        )
        schema = ", ".join(
            ["lang string", *(f"{name} binary" for name in _BLOCK_ARRAY_DTYPES)]
        )
        self._blocks = materialize(partitioned.mapInArrow(pack_blocks, schema))

    def times(self, vectors: DataFrame, vector_col: str, vector_size: int) -> DataFrame:
        """Multiply the matrix by ``vectors``, returning ``lang, id, product`` for each matrix row.

        ``vectors`` is a materialized table of ``lang, id`` and the array column ``vector_col``,
        where ``id`` identifies a matrix column. Each task scans it in batches and keeps only the
        vectors referenced by its block.
        """
        uri = get_materialized_uri(vectors)

        def load_vectors(lang, columns):
            filesystem, path = fs.FileSystem.from_uri(uri)
            index = pd.Index(columns)
            block_vectors = np.zeros((vector_size, len(columns)))
            scan = ds.dataset(path, filesystem=filesystem).to_batches(
                columns=["id", vector_col],
                filter=pc.field("lang") == lang,
                use_threads=False,
            )
            for batch in scan:
                positions = index.get_indexer(batch["id"].to_numpy())
                values = batch[vector_col].flatten().to_numpy().reshape(-1, vector_size)
                block_vectors[:, positions[positions >= 0]] = values[positions >= 0].T
            return block_vectors

        def multiply_blocks(batches):
            for block in (row for batch in batches for row in batch.to_struct_array()):
                rows, columns, row_idx, col_idx, values = (
                    np.frombuffer(block[name].as_py(), dtype)
                    for name, dtype in _BLOCK_ARRAY_DTYPES.items()
                )
                sums = [
                    np.bincount(row_idx, values * factors[col_idx])
                    for factors in load_vectors(block["lang"], columns)
                ]
                offsets = np.arange(len(rows) + 1, dtype=np.int32) * vector_size
                product = pa.ListArray.from_arrays(
                    offsets, np.column_stack(sums).ravel()
                )
                lang = pa.repeat(block["lang"], len(rows))
                yield pa.record_batch({"lang": lang, "id": rows, "product": product})

        partial_sums = self._blocks.mapInArrow(
            multiply_blocks, "lang string, id long, product array<double>"
        )
        total = weighted_sum("product", F.lit(1.0), vector_size).alias("product")
        return partial_sums.groupBy("lang", "id").agg(total)

    def release(self) -> None:
        """Release the materialized blocks. Results of ``times`` must not be read afterward."""
        release(self._blocks)


def assign_word_ids(words: DataFrame) -> tuple[DataFrame, int]:
    """Materialize unique ``lang, word`` rows and add ``id = xxhash64(seed, word)``.

    Returns the DataFrame and the seed. The seed is chosen to avoid hash collisions within each
    language, so other tables can compute the same IDs without a join.
    """
    words = materialize(words)
    for seed in itertools.count():
        with_ids = words.withColumn("id", F.xxhash64(F.lit(seed), "word"))
        if with_ids.groupBy("id", "lang").count().where("count > 1").isEmpty():
            return with_ids, seed

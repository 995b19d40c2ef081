"""Replay a stored table through streaming jobs, for backfills and trial runs."""

from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyglot.runtime.filesystem import escape_glob

DEFAULT_NUM_BATCHES = 3


def split_into_batches(
    df: DataFrame, arrival_col: str, count: int = DEFAULT_NUM_BATCHES
) -> Iterator[DataFrame]:
    """Split ``df`` into ``count`` consecutive ranges of a timestamp or sequence number column."""
    arrival = F.col(arrival_col).cast("double")
    min_arrival, max_arrival = df.agg(F.min(arrival), F.max(arrival)).first()
    if min_arrival is None:
        yield df
        return
    boundaries = [
        min_arrival + (max_arrival - min_arrival) * i / count for i in range(1, count)
    ]
    for lower, upper in pairwise([float("-inf"), *boundaries, float("inf")]):
        yield df.filter((arrival >= lower) & (arrival < upper))


def replay(
    df: DataFrame,
    arrival_col: str,
    landing_dir: str,
    *jobs: Callable[[DataFrame], StreamingQuery],
    count: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Append ``df`` to ``landing_dir`` in batches, running ``jobs`` after each batch.

    Every job terminates after each batch and resumes from its checkpoint for the next one, as it
    would under a scheduler. A checkpoint is tied to its landing directory, so keep them together.
    """
    spark = df.sparkSession
    for batch in split_into_batches(df, arrival_col, count):
        batch.write.mode("append").parquet(landing_dir)
        stream = spark.readStream.schema(df.schema).parquet(escape_glob(landing_dir))
        for query in [start_job(stream) for start_job in jobs]:
            query.awaitTermination()

"""Helpers for running predefined queries against the test datasets."""

import inspect
from dataclasses import dataclass
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tests.support.frames import collect_sorted_rows

# Maps each dataset to the SparkSession fixture used to query it.
SESSION_FIXTURE_BY_DATASET = {
    "sample": "spark",
    "awkward": "shuffling_spark",
    "empty": "spark",
}


@dataclass(frozen=True)
class QueryRun:
    name: str
    data_dir: str
    output: Path
    schema: StructType
    rows: list[tuple]


def parametrize_query_runs(*query_names, on=tuple(SESSION_FIXTURE_BY_DATASET)):
    """Parametrize the ``run`` fixture with every combination of query name and dataset."""
    return pytest.mark.parametrize(
        "run", list(product(query_names, on)), indirect=True, ids="-".join
    )


def run_query(query, spark, data_dir, output):
    writes_files = "output_dir" in inspect.signature(query).parameters
    result_df = (
        query(spark, data_dir, str(output)) if writes_files else query(spark, data_dir)
    )
    return QueryRun(
        query.__name__,
        data_dir,
        output,
        result_df.schema,
        collect_sorted_rows(result_df),
    )

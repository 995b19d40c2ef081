"""Extract the main text of web pages by wrapper induction.

Every page contributes to its host's wrapper. Each task aligns the pages in its partition, and only
the small partial layouts are shuffled and merged, in two stages. A second pass counts the pages
that contain each text in each layout slot. A third applies the host's wrapper to each page, so the
pages of a skewed host are never collected in a single task.
"""

import itertools
import json
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyglot.llm.article import extract_article_text, parse_page_slots
from tallyglot.llm.columns import sanitize_text
from tallyglot.llm.wrappers import (
    SLOT_TOTAL_FIELDS,
    Slot,
    merge_wrapper,
    align_trees,
    prune_rare_slots,
)
from tallyglot.operators.joins import attach
from tallyglot.runtime.scratch import materialize

_WRAPPER_SCHEMA = "host string, wrapper string, share int"
_SLOT_OCCURRENCE_SCHEMA = pa.schema(
    {"host": pa.string()}
    | dict.fromkeys(("slot", "text", "pages", "instances", "link_chars"), pa.int64())
)
# Text key that marks an occurrence of the slot itself. Its encoded text length is 0.
_NO_TEXT_SENTINEL = 1
_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_MAX_HOSTS_IN_MEMORY = 512
_TASKS_PER_SHARE = 512
_OCCURRENCES_PER_BATCH = 10_000


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or an empty string if it has none."""
    return F.lower(F.regexp_extract(sanitize_text(url), _HOST_PATTERN, 1))


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Induce ``host, wrapper`` (JSON) from all ``url, html`` rows, skipping pages without a host."""
    pages_with_host = pages.select(
        extract_host("url").alias("host"), sanitize_text("html").alias("html"), "url"
    )
    pages_with_host = pages_with_host.where("host != ''")
    merged = pages_with_host.drop("url").mapInArrow(
        partial(_merge_by_host, _parse_page_layout), _WRAPPER_SCHEMA
    )
    for partition_keys in (["host", "share"], ["host"]):
        partitioned = merged.repartition(*partition_keys).sortWithinPartitions("host")
        merged = partitioned.mapInArrow(
            partial(_merge_by_host, _deserialize_wrapper), _WRAPPER_SCHEMA
        )
    layouts = materialize(merged.drop("share"))
    totals = _aggregate_slot_totals(
        attach(pages_with_host, layouts, ["host"], spread_by=["url", "html"]).drop(
            "url"
        )
    )

    @F.arrow_udf("string")
    def attach_totals(serialized_wrappers: pa.Array, slot_totals: pa.Array) -> pa.Array:
        updated = (
            _attach_slot_totals(a.as_py(), b.as_py())
            for a, b in zip(serialized_wrappers, slot_totals)
        )
        return pa.array(updated, pa.string())

    return layouts.join(totals, "host").select(
        "host", attach_totals("wrapper", "slots").alias("wrapper")
    )


def extract_articles(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id, url, text`` for each ``page_id, url, html`` row.

    By default, ``wrappers`` are induced from ``pages``. ``text`` is the article's blocks in
    document order, joined by blank lines, and is empty for a null page or one without an article.
    A page without a host or wrapper falls back to single-page extraction. Duplicate rows and null
    ids are processed like any others, and duplicates of a page do not make its text boilerplate.
    """
    wrappers = induce_wrappers(pages) if wrappers is None else wrappers
    pages_with_host = pages.select(
        "page_id", "url", "html", extract_host("url").alias("host")
    )
    host_wrappers = wrappers.select("host", "wrapper")
    joined = attach(
        pages_with_host,
        host_wrappers,
        ["host"],
        spread_by=["page_id", "url"],
        how="left",
    )

    @F.arrow_udf("string")
    def extract_text(htmls: pa.Array, serialized_wrappers: pa.Array) -> pa.Array:
        texts = {}
        for wrapper, rows in _group_rows_by_wrapper(serialized_wrappers):
            texts.update(
                (row, extract_article_text(htmls[row].as_py(), wrapper)) for row in rows
            )
        return pa.array([texts[row] for row in range(len(htmls))], pa.string())

    return joined.select(
        "page_id", "url", extract_text(sanitize_text("html"), "wrapper").alias("text")
    )


def _group_rows_by_wrapper(
    serialized_wrappers: pa.Array,
) -> Iterator[tuple[Slot | None, Iterator[int]]]:
    """Yield each distinct wrapper, deserialized once, with the indices of the rows that use it."""
    encoded = serialized_wrappers.dictionary_encode(null_encoding="encode")
    wrapper_ids = encoded.indices.to_numpy()
    for wrapper_id, rows in itertools.groupby(
        wrapper_ids.argsort().tolist(), wrapper_ids.__getitem__
    ):
        wrapper_json = encoded.dictionary[wrapper_id].as_py()
        yield wrapper_json and _deserialize_wrapper(wrapper_json), rows


def _parse_page_layout(html: str) -> Slot:
    tree = parse_page_slots(html)
    for slot in tree.walk():
        slot.chars = slot.link_chars = 0
        slot.texts.clear()
        slot.blocks.clear()
    return tree


def _aggregate_slot_totals(pages_with_wrapper: DataFrame) -> DataFrame:
    """Aggregate ``host, html, wrapper`` rows into ``host, slots``.

    Each entry of ``slots`` holds a slot's id followed by its ``SLOT_TOTAL_FIELDS`` values.
    """
    occurrences = pages_with_wrapper.mapInArrow(
        _iter_slot_occurrences, from_arrow_schema(_SLOT_OCCURRENCE_SCHEMA)
    )
    sums = {
        name: F.sum(name).alias(name) for name in ("pages", "instances", "link_chars")
    }
    text_totals = occurrences.groupBy("host", "slot", "text").agg(*sums.values())
    page_count = F.col("pages")
    text_length = F.shiftright("text", 32)
    slot_totals = text_totals.groupBy("host", "slot").agg(
        F.sum(F.when(F.col("text") == _NO_TEXT_SENTINEL, page_count)).alias("pages"),
        sums["instances"],
        F.sum(page_count * text_length).alias("chars"),
        sums["link_chars"],
        F.sum(F.when(page_count > 1, text_length).otherwise(0)).alias(
            "recurring_chars"
        ),
        F.sum(F.when(page_count > 1, page_count * text_length).otherwise(0)).alias(
            "repeated_chars"
        ),
    )
    return slot_totals.groupBy("host").agg(
        F.collect_list(F.array("slot", *SLOT_TOTAL_FIELDS)).alias("slots")
    )


def _iter_slot_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per layout slot found in a page, plus one per text in that slot."""
    for batch in batches:
        hosts = batch["host"].to_pylist()
        htmls = batch["html"]
        occurrences = []
        for layout, rows in _group_rows_by_wrapper(batch["wrapper"]):
            slot_ids = {slot: slot_id for slot_id, slot in enumerate(layout.walk())}
            for row in rows:
                for page_slot, layout_slot in align_trees(
                    parse_page_slots(htmls[row].as_py()), layout
                )[1]:
                    slot_key = hosts[row], slot_ids[layout_slot]
                    occurrences.append(
                        (
                            *slot_key,
                            _NO_TEXT_SENTINEL,
                            1,
                            page_slot.instances,
                            page_slot.link_chars,
                        )
                    )
                    occurrences += (
                        (*slot_key, text_key, 1, 0, 0) for text_key in page_slot.texts
                    )
                if len(occurrences) >= _OCCURRENCES_PER_BATCH:
                    yield pa.record_batch(
                        list(zip(*occurrences)), schema=_SLOT_OCCURRENCE_SCHEMA
                    )
                    occurrences = []
        if occurrences:
            yield pa.record_batch(
                list(zip(*occurrences)), schema=_SLOT_OCCURRENCE_SCHEMA
            )


def _attach_slot_totals(stored: str, slot_totals: list[list[int]]) -> str:
    layout = _deserialize_wrapper(stored)
    totals_by_id = {slot_id: values for slot_id, *values in slot_totals}
    for slot_id, slot in enumerate(layout.walk()):
        for name, value in zip(
            SLOT_TOTAL_FIELDS, totals_by_id.get(slot_id, itertools.repeat(0))
        ):
            setattr(slot, name, value)
    return _serialize_wrapper(layout)


def _serialize_wrapper(tree: Slot) -> str:
    return json.dumps(tree.to_list(), separators=",:")


def _deserialize_wrapper(stored: str) -> Slot:
    return Slot.from_list(json.loads(stored))


def _merge_by_host(
    read: Callable[[str], Slot], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse the second column with ``read`` and merge the trees by host, in bounded memory.

    If the input is sorted by host, each host is emitted only once.
    """
    wrappers = {}
    for batch in batches:
        for host, source in zip(batch["host"].to_pylist(), batch[1]):
            tree = read(source.as_py())
            if host in wrappers:
                merge_wrapper(wrappers[host], tree)
                continue
            if len(wrappers) == _MAX_HOSTS_IN_MEMORY:
                yield _to_record_batch(wrappers)
                wrappers = {}
            prune_rare_slots(tree)
            wrappers[host] = tree
    if wrappers:
        yield _to_record_batch(wrappers)


def _to_record_batch(wrappers: dict[str, Slot]) -> pa.RecordBatch:
    serialized_wrappers = [_serialize_wrapper(tree) for tree in wrappers.values()]
    salt = TaskContext.get().partitionId() // _TASKS_PER_SHARE
    salts = pa.array([salt] * len(wrappers), pa.int32())
    return pa.record_batch(
        {"host": list(wrappers), "wrapper": serialized_wrappers, "share": salts}
    )

"""Normalize JSON chat records with different layouts into canonical turns.

The sorted nested field paths of a record are hashed into a schema fingerprint. Each distinct
fingerprint is resolved once to a declarative layout that specifies the role and text fields. Paths
use the notation ``messages[].content``. Only built-in Spark expressions are used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglot.operators.joins import attach

# Fields nested more than this many objects deep do not affect the fingerprint.
MAX_PATH_DEPTH = 4


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed role. Non-empty text at ``extra`` is appended as a paragraph."""

    role: str
    text: str
    extra: str | None = None
    optional: bool = False

    def required_paths(self) -> list[str]:
        return [] if self.optional else [self.text]

    def turns(self, record: Column) -> Column:
        """Return a one-turn array, or an empty one if an optional text is missing or null."""
        text = _get_string_at_path(record, self.text)
        extra = (
            [F.nullif(_get_string_at_path(record, self.extra), F.lit(""))]
            if self.extra
            else []
        )
        turn = F.array(_turn(F.lit(self.role), F.concat_ws("\n\n", text, *extra)))
        return (
            F.when(text.isNull(), F.array()).otherwise(turn) if self.optional else turn
        )


@dataclass(frozen=True)
class Messages:
    """One turn per element of the array at ``path``, with roles mapped through ``aliases``.

    The text may also be a list of parts, whose ``text`` fields are joined with newlines.
    """

    path: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> list[str]:
        return [f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"]

    def turns(self, record: Column) -> Column:
        messages = F.try_variant_get(record, f"$.{self.path}", "array<variant>")
        return F.transform(messages, self._turn)

    def _turn(self, message: Column) -> Column:
        role = _get_string_at_path(message, self.role)
        alias_cases = [
            F.when(role == alias, name) for alias, name in self.aliases.items()
        ]
        parts = F.try_variant_get(message, f"$.{self.text}", "array<variant>")
        joined = F.array_join(
            F.transform(parts, lambda part: _get_string_at_path(part, "text")), "\n"
        )
        return _turn(
            F.coalesce(*alias_cases, role),
            F.coalesce(joined, _get_string_at_path(message, self.text)),
        )


Layouts = Mapping[str, Sequence[Turn | Messages]]

_SYSTEM_TURN = Turn("system", "system", optional=True)
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}

# Order matters: a record uses the first layout whose required paths are all present.
LAYOUTS: Layouts = {
    "messages": [_SYSTEM_TURN, Messages("messages", "role", "content")],
    "speakers": [
        _SYSTEM_TURN,
        Messages("conversations", "from", "value", _ROLE_ALIASES),
    ],
    "thread": [Messages("thread.posts", "author.role", "body.text")],
    "instruction": [
        _SYSTEM_TURN,
        Turn("user", "instruction", "input"),
        Turn("assistant", "output"),
    ],
    "completion": [
        _SYSTEM_TURN,
        Turn("user", "prompt"),
        Turn("assistant", "completion"),
    ],
    "response": [_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "response")],
    "question": [
        _SYSTEM_TURN,
        Turn("user", "question", "context"),
        Turn("assistant", "answer"),
    ],
}


def build_layout_catalog(
    records_df: DataFrame, layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Return ``fingerprint, paths, n_records, layout`` for each distinct JSON schema in ``record``.

    ``layout`` is null if no layout matches. Null and malformed records have no paths.
    """

    def has_required_paths(parts: Sequence[Turn | Messages]) -> Column:
        required = [path for part in parts for path in part.required_paths()]
        return F.size(F.array_except(F.lit(required), "paths")) == 0

    layout = F.coalesce(
        *(F.when(has_required_paths(parts), name) for name, parts in layouts.items())
    )
    paths_df = records_df.select(
        _sorted_paths(F.try_parse_json("record")).alias("paths")
    )
    return (
        paths_df.groupBy("paths")
        .agg(F.count("*").alias("n_records"))
        .select(F.xxhash64("paths").alias("fingerprint"), "*", layout.alias("layout"))
    )


def normalize_turns(
    records_df: DataFrame,
    keys: Sequence[str] = ("conv_id",),
    layouts: Layouts = LAYOUTS,
) -> DataFrame:
    """Explode records into one row per turn, with ``keys`` and ``layout, turn, role, text``.

    Turns are numbered from 0. A null or missing role or text becomes an empty string. Duplicate
    records and null keys are processed normally. Null, malformed and unrecognized records produce
    no rows; ``build_layout_catalog`` counts them. Spark's JSON parser treats a record as malformed
    if it contains a string longer than 20 million characters.
    """
    parsed_df = records_df.select(*keys, F.try_parse_json("record").alias("record"))
    fingerprinted_df = parsed_df.withColumn(
        "fingerprint", F.xxhash64(_sorted_paths(F.col("record")))
    )
    catalog_df = (
        build_layout_catalog(records_df, layouts)
        .select("fingerprint", "layout")
        .dropna()
    )
    layout_cases = [
        F.when(
            F.col("layout") == name,
            F.concat(*(part.turns(F.col("record")) for part in parts)),
        )
        for name, parts in layouts.items()
    ]
    return (
        attach(fingerprinted_df, catalog_df, ["fingerprint"], spread_by=keys)
        .select(
            *keys,
            "layout",
            F.posexplode(F.coalesce(*layout_cases)).alias("turn", "content"),
        )
        .select(
            *keys, "layout", F.col("turn").cast("long"), "content.role", "content.text"
        )
    )


def _turn(role: Column, text: Column) -> Column:
    empty = F.lit("")
    return F.struct(
        F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )


def _get_string_at_path(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "string")


def _sorted_paths(record: Column) -> Column:
    return F.sort_array(_field_paths(record, F.lit(""), MAX_PATH_DEPTH))


def _field_paths(value: Column, prefix: Column, depth: int) -> Column:
    """Recursively collect an object's field paths. Non-object values give an empty array."""

    def get_entry_paths(entry: Column) -> Column:
        path = F.concat(prefix, entry.key)
        if depth == 1:
            return F.array(path)
        elements = F.try_variant_get(entry.value, "$", "array<variant>")
        children = F.coalesce(
            F.transform(elements, lambda child: _path_step_struct(child, "[].")),
            F.array(_path_step_struct(entry.value, ".")),
        )
        nested_paths = F.transform(
            children,
            lambda child: _field_paths(
                child.value, F.concat(path, child.step), depth - 1
            ),
        )
        return F.array_union(F.array(path), F.flatten(nested_paths))

    fields = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
    return F.coalesce(F.flatten(F.transform(fields, get_entry_paths)), F.array())


def _path_step_struct(value: Column, step: str) -> Column:
    return F.struct(value.alias("value"), F.lit(step).alias("step"))

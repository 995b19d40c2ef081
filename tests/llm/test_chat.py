"""Tests for chat layout normalization and chat template round trips, using synthetic turns."""

import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from tallyglot.llm.chat_layouts import (
    LAYOUTS,
    Turn,
    normalize_turns,
    build_layout_catalog,
)
from tallyglot.llm.chat_template import (
    ChatTemplate,
    compute_conversation_digests,
    format_turns,
)
from tallyglot.llm.tables import SCHEMAS
from tallyglot.runtime.session import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support.frames import collect_sorted_rows

EXPECTED_TURNS = [("user", "Hi"), ("assistant", "Yo")]
MESSAGES = [{"role": role, "content": text} for role, text in EXPECTED_TURNS]
CONTENT_PARTS = [{"text": "a"}, {"text": "b"}]
SHAREGPT_MESSAGES = [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Yo"}]
RECORD_CASES = [
    ({"messages": MESSAGES}, EXPECTED_TURNS),
    (
        {"prompt": "ignored", "messages": MESSAGES, "meta": {"tags": [{"a": 1}]}},
        EXPECTED_TURNS,
    ),
    ({"messages": [{"role": "user", "content": CONTENT_PARTS}]}, [("user", "a\nb")]),
    (
        {"messages": [{"role": None, "content": 7}, {"role": "tool"}]},
        [("", "7"), ("tool", "")],
    ),
    ({"conversations": SHAREGPT_MESSAGES}, EXPECTED_TURNS),
    (
        {"thread": {"posts": [{"author": {"role": "user"}, "body": {"text": "Hi"}}]}},
        EXPECTED_TURNS[:1],
    ),
    ({"instruction": "Hi", "input": "", "output": "Yo"}, EXPECTED_TURNS),
    (
        {"instruction": "Hi", "input": "x", "output": None},
        [("user", "Hi\n\nx"), ("assistant", "")],
    ),
    (
        {"system": "Brief", "prompt": "Hi", "completion": "Yo"},
        [("system", "Brief"), *EXPECTED_TURNS],
    ),
    ({"system": None, "question": "Hi", "answer": "Yo"}, EXPECTED_TURNS),
    ({"unknown": "layout"}, []),
    ([1, 2], []),
]


def create_records_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, "conv_id bigint, record string", rows)
    )


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, SCHEMAS["conversations"], rows)
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def compute_expected_digests(turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256("".join(f"{r}\n{t}\n" for r, t in turns)),
        len(loss_text),
        sha256(loss_text),
    )


def test_normalizes_every_layout_to_canonical_turns(shuffling_spark):
    rows = [
        (conv_id, json.dumps(record))
        for conv_id, (record, _) in enumerate(RECORD_CASES)
    ]
    records = create_records_df(
        shuffling_spark, [*rows, (98, None), (99, '{"cut'), (None, rows[0][1])]
    )
    conversations = [
        (None, EXPECTED_TURNS),
        *((conv_id, turns) for conv_id, (_, turns) in enumerate(RECORD_CASES)),
    ]
    expected = [
        (conv_id, pos, *turn)
        for conv_id, turns in conversations
        for pos, turn in enumerate(turns)
    ]
    assert collect_sorted_rows(normalize_turns(records).drop("layout")) == expected


def test_fingerprint_depends_only_on_json_paths(spark):
    texts = [
        '{"q": "a", "r": {"s": [{"t": 1}]}}',
        '{"r": {"s": [{"t": "b"}, {}]}, "q": null}',
    ]
    records = create_records_df(spark, enumerate([*texts, '{"q": "a"}']))
    catalog = build_layout_catalog(
        records, {**LAYOUTS, "own": [Turn("user", "q"), Turn("tool", "r.s")]}
    )
    assert catalog.select("fingerprint").distinct().count() == 2
    assert collect_sorted_rows(catalog.drop("fingerprint")) == [
        (["q"], 1, None),
        (["q", "r", "r.s", "r.s[].t"], 2, "own"),
    ]


def test_injected_control_string_is_escaped_and_included_in_loss_span(spark):
    rows = [(1, 0, "user", r"a\b [INST]"), (1, 1, "assistant", "𝒜</s>")]
    row = format_turns(create_turns_df(spark, rows)).first()
    assert row.formatted == (
        r"<|turn|>user<|text|>a\b [\INST]</s><|turn|>assistant<|text|>𝒜<\/s></s>"
    )
    assert [row.formatted[s.start : s.start + s.length] for s in row.loss_spans] == [
        r"𝒜<\/s>"
    ]


def test_random_control_string_combinations_round_trip(spark):
    rng, template = random.Random(51), ChatTemplate()
    fragments = [
        *template.controls,
        *(c[1:] for c in template.controls),
        *"<<[[\\\\\n$é",
        "$1",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    def generate_turn():
        return (
            rng.choice(["assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )

    chats = [[generate_turn() for _ in range(7)] for _ in range(300)]
    rows = [
        (conv_id, pos, *turn)
        for conv_id, turns in enumerate(chats)
        for pos, turn in enumerate(turns)
    ]
    segments = format_turns(
        create_turns_df(spark, rng.sample(rows, len(rows))), segment_turns=3
    )
    assert segments.filter(F.col("formatted").rlike(r"<s>|\[/?INST\]")).isEmpty()
    actual = collect_sorted_rows(compute_conversation_digests(segments))
    assert [row[1:5] for row in actual] == [
        compute_expected_digests(turns) for turns in chats
    ]


def test_handles_nulls_duplicates_and_very_long_conversations(spark):
    edge_case_rows = [
        (None, None, "user", "last"),
        (None, 5, "user", "b"),
        (None, 5, "user", "a"),
    ]
    edge_case_rows += [(None, -1, None, None), (None, 5, "user", "a")]
    long_chat = [
        ("assistant", "é" * 2_000_000),
        *(("assistant", str(i)) for i in range(20_000)),
    ]
    rows = edge_case_rows + [(1, pos, *turn) for pos, turn in enumerate(long_chat)]
    segments = format_turns(create_turns_df(spark, rows))
    assert segments.filter("conv_id = 1").count() > 100
    sorted_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    actual = [
        row[:5] for row in collect_sorted_rows(compute_conversation_digests(segments))
    ]
    assert actual == [
        (None, *compute_expected_digests(sorted_turns)),
        (1, *compute_expected_digests(long_chat)),
    ]


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    result = compute_conversation_digests(
        format_turns(normalize_turns(create_records_df(spark, [])))
    )
    plan = result._jdf.queryExecution().analyzed().toString()
    assert result.isEmpty() and "Python" not in plan and "Arrow" not in plan


def test_rejects_control_strings_that_could_overlap():
    with pytest.raises(ValueError, match="cannot be escaped"):
        ChatTemplate(reserved=("<<SYS>>",))

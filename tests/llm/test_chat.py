"""Tests for chat layouts and formatting. All conversations are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql.functions import struct

from offerscope.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    audit_chats,
    format_chats,
)
from offerscope.llm.chat_layouts import (
    LAYOUTS,
    ChatLayout,
    TurnMapping,
    normalize_turns,
    count_by_layout,
)
from tests.llm import corpus

RECORD_SCHEMA = "conv_id long, turn long, record string"
EXCHANGE = [("user", "Hi"), ("assistant", "Yes?")]
MESSAGES = [{"role": role, "content": text} for role, text in EXCHANGE]

RECORD_FORMAT_CASES = [
    ({"role": "tool", "text": None}, "turn", [("tool", "")]),
    (
        {"role": "user", "content": [{"text": "a"}, {"text": "b"}]},
        "message",
        [("user", "a\nb")],
    ),
    ({"messages": MESSAGES, "prompt": "Hi", "meta": {"role": 1}}, "messages", EXCHANGE),
    (
        {"system": "Be brief", "messages": MESSAGES},
        "messages",
        [("system", "Be brief"), *EXCHANGE],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"value": "Yes?", "from": "gpt"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "Yes?"}]}]},
        "contents",
        EXCHANGE[1:],
    ),
    (
        {"instruction": "Add", "input": "1 2", "output": 3},
        "instruction_output",
        [("user", "Add\n\n1 2"), ("assistant", "3")],
    ),
    (
        {"instruction": "Hi", "context": "", "response": "Yes?"},
        "instruction_response",
        EXCHANGE,
    ),
    ({"completion": "Yes?", "prompt": "Hi", "id": 4}, "prompt_completion", EXCHANGE),
    ({"prompt": "Hi", "response": "Yes?"}, "prompt_response", EXCHANGE),
    ({"question": "Hi", "answer": "Yes?"}, "question_answer", EXCHANGE),
    ({"inputs": "Hi", "targets": "Yes?"}, "inputs_targets", EXCHANGE),
    ({"frage": "Hi", "antwort": "Yes?"}, None, []),
    ([1, 2], None, []),
]


def make_turn_records(spark, rows):
    records = [
        (conv_id, turn, json.dumps({"role": r, "text": t}))
        for conv_id, turn, r, t in rows
    ]
    return corpus.table(spark, records, RECORD_SCHEMA)


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def digests(turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256_hex("".join(f"{r}\n{t}\n" for r, t in turns)),
        len(loss_text),
        sha256_hex(loss_text),
    )


def test_detects_layout_from_record_fields(spark):
    rows = [
        (conv_id, 0, json.dumps(record))
        for conv_id, (record, _, _) in enumerate(RECORD_FORMAT_CASES)
    ]
    normalized = normalize_turns(corpus.table(spark, rows, RECORD_SCHEMA))
    actual = sorted(normalized.collect())
    assert [(row.layout, list(map(tuple, row.turns))) for row in actual] == [
        case[1:] for case in RECORD_FORMAT_CASES
    ]
    unmatched = count_by_layout(normalized).filter("layout IS NULL").collect()
    assert sorted(row.paths for row in unmatched) == [[], ["antwort", "frage"]]


def test_custom_layout_maps_typed_columns(spark):
    german_layout = ChatLayout(
        "german", [TurnMapping("user", "frage"), TurnMapping("assistant", "antwort")]
    )
    df = corpus.table(spark, [("Hi", "Yes?")], "frage string, antwort string")
    actual = normalize_turns(
        df.select(struct("*").alias("record")), [LAYOUTS[0], german_layout]
    )
    assert list(map(tuple, actual.first().turns)) == EXCHANGE


def test_format_chats_returns_text_and_loss_spans(spark):
    rows = [(1, 1, "assistant", "é</turn>"), (1, 0, "user", r"\ <b>")]
    actual = format_chats(make_turn_records(spark, rows)).first()
    assert actual.formatted == "<turn>user\n\\ <b></turn><turn>assistant\né␛2</turn>"
    assert [actual.formatted[start:end] for start, end in actual.loss_spans] == ["é␛2"]


@pytest.mark.parametrize(
    "template", [DEFAULT_TEMPLATE, ChatTemplate("<|im_start|>", "<|im_end|>\n", "\\")]
)
def test_adversarial_text_round_trips_across_parts(spark, template):
    rng = random.Random(2)
    fragments = [
        template.opening,
        template.closing,
        template.escape,
        *"0123<\n\ufeff",
        "\U0001f600",
    ]
    fragments += [template.closing[:-2], template.closing[:-1], template.closing[1:]]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [(rng.choice(["assistant", random_text()]), random_text()) for _ in range(9)]
        for _ in range(40)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(chats)
        for i, turn in enumerate(turns)
    ]
    parts = format_chats(make_turn_records(spark, rows), template, turns_per_part=4)
    audit = audit_chats(parts, template)
    assert [tuple(row)[1:5] for row in sorted(audit.collect())] == list(
        map(digests, chats)
    )
    corpus.assert_native_plan(audit)


@pytest.mark.parametrize(
    "markers", [("### A", "### B"), ("<a>", "<a>"), ("", "<b>"), ("<1", "<b")]
)
def test_template_rejects_injectable_markers(markers):
    with pytest.raises(ValueError, match="[Mm]arker"):
        ChatTemplate(*markers)


def test_handles_edge_cases_and_empty_input(spark):
    long_text = corpus.generate_text("long", 200_000)
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 5, None, None),
        (None, 0, "assistant", long_text),
    ]
    malformed = corpus.table(spark, [(2, 0, None), (2, 1, '{"role": ')], RECORD_SCHEMA)
    records = corpus.with_conflicting_columns(
        make_turn_records(spark, rows).union(malformed)
    )
    actual = {row.conv_id: row for row in audit_chats(format_chats(records)).collect()}
    expected_turns = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "last"),
    ]
    assert tuple(actual[1])[1:5] == digests(expected_turns)
    assert tuple(actual[None])[1:5] == digests([("assistant", long_text)])
    assert tuple(actual[2])[1:] == (*digests([]), 0, 2)
    assert format_chats(records.limit(0)).count() == 0

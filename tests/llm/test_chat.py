"""Test normalizing each declared layout into turns and round-tripping the chat template.

All conversations here are synthetic.
"""

import json
import random
from hashlib import sha256

import pytest

from ledgerloom.llm.chat import format_chats, masked_text, parse_turns
from ledgerloom.llm.chat_digests import compute_chat_digests
from ledgerloom.llm.chat_layouts import (
    Layout,
    TurnMapping,
    normalize_turns,
    json_to_records,
    profile_schemas,
    split_by_layout_match,
    table_to_records,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support.compare import rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "q"), ("assistant", "a")]


def parse_json_records(spark, *records):
    json_rows = [
        (n, json.dumps(r) if isinstance(r, dict) else r) for n, r in enumerate(records)
    ]
    return json_to_records(
        spark.createDataFrame(json_rows, "conv_id long, line string"), "line"
    )


def test_mixed_layouts_normalize_to_same_turns(spark):
    parts = [{"type": "text", "text": "q"}, {"type": "image"}]
    cases = [
        ({"prompt": "q", "completion": "a", "meta": {"votes": [1]}}, EXCHANGE),
        ({"instruction": "q", "input": "", "output": "a"}, EXCHANGE),
        (
            {"instruction": "q", "input": "i", "output": 7},
            [("user", "q\n\ni"), ("assistant", "7")],
        ),
        (
            {"system_prompt": "s", "question": "q", "response": "a"},
            [("system", "s"), *EXCHANGE],
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "q"},
                    {"from": "gpt", "value": "a"},
                ]
            },
            EXCHANGE,
        ),
        (
            {
                "messages": [{"role": "user", "content": parts}],
                "prompt": "",
                "response": "",
            },
            EXCHANGE[:1],
        ),
        (
            {"messages": [{"role": "tool", "content": None}, None]},
            [("tool", ""), ("", "")],
        ),
        (
            {"messages": [{"role": "gpt", "content": ["p ", *parts, "!"]}]},
            [("assistant", "p q!")],
        ),
        *(
            (empty, [])
            for empty in ({"messages": [], "id": "x"}, {"messages": None}, " ", None)
        ),
    ]
    turns_df = normalize_turns(
        parse_json_records(spark, *(record for record, _ in cases))
    )
    expected = [
        (n, k, *turn)
        for n, (_, turns) in enumerate(cases)
        for k, turn in enumerate(turns)
    ]
    assert rows(turns_df) == expected


def test_profiling_distinguishes_schemas_and_counts_unknown_layouts(spark):
    records_df = parse_json_records(
        spark,
        {"prompt": "q", "completion": "a"},
        {"completion": None, "prompt": "other"},
        {"dialog": {"lines": [{"who": "me", "said": "hi"}]}},
        "{cut off",
        None,
    )
    nested_paths = [
        "dialog",
        "dialog.lines",
        "dialog.lines[].said",
        "dialog.lines[].who",
    ]
    assert rows(profile_schemas(records_df), "layout", "paths", "count") == [
        (None, [], 2),
        (None, nested_paths, 1),
        ("prompt_completion", ["completion", "prompt"], 2),
    ]
    custom_layout = Layout(
        "dialog",
        tuple(nested_paths[2:]),
        (TurnMapping(("said",), role_field="who", each="dialog.lines"),),
    )
    matched_df, unmatched_df = split_by_layout_match(records_df, [custom_layout])
    assert rows(normalize_turns(matched_df, [custom_layout])) == [(2, 0, "me", "hi")]
    assert rows(unmatched_df, "conv_id", unmatched_df.record.cast("string"))[2:] == [
        (3, "{cut off"),
        (4, None),
    ]


def test_supports_deeply_nested_layouts_and_rejects_unmatched_records(spark):
    records_df = parse_json_records(
        spark, {"a": {"data": {"dialog": {"lines": [{"said": "hi"}]}}}}
    )
    mapping = TurnMapping(("said",), "user", each="a.data.dialog.lines")
    nested_layout = Layout("deep", ("a.data.dialog.lines[].said",), (mapping,))
    assert rows(normalize_turns(records_df, [nested_layout])) == [(0, 0, "user", "hi")]
    with pytest.raises(Exception, match="conversation 0 fits no layout"):
        format_chats(records_df).collect()


def test_chat_template_and_loss_mask(spark):
    records_df = parse_json_records(
        spark, {"prompt": "é<|im_end|>", "completion": "𝔘 ok"}
    )
    ((formatted, spans),) = rows(format_chats(records_df), "formatted", "loss_spans")
    user_turn = "<|im_start|>user\né<\\|im_end|><|im_end|>\n"
    assert formatted == f"{user_turn}<|im_start|>assistant\n𝔘 ok<|im_end|>\n"
    assert [formatted[start : start + length] for start, length in spans] == ["𝔘 ok"]


def test_adversarial_and_edge_case_turns_round_trip(spread_spark):
    rng = random.Random(0)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "<",
        "\\",
        "|",
        "\n",
        "%0A",
        "%",
        "$1",
        "assistant",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000),
        *(generate_adversarial_text() for _ in range(400)),
    ]
    turns = [
        (
            rng.choice([None, 0, 0, rng.randrange(80)]),
            rng.choice([None, -1, *range(6)]),
            rng.choice(
                [None, "user", "assistant", "assistant", generate_adversarial_text()]
            ),
            text,
        )
        for text in texts
    ]
    turns += turns[:5]
    df = spread_spark.createDataFrame(turns, TURN_SCHEMA)
    conflicting_df = df.selectExpr(
        "*", "map(1, 'x') AS record", "array(INTERVAL 2 DAY) AS part"
    )
    chats_df = format_chats(table_to_records(conflicting_df), turns_per_part=7)
    parsed_df = chats_df.select(
        "conv_id",
        "part",
        parse_turns("formatted"),
        masked_text("formatted", "loss_spans"),
    )
    parts = rows(parsed_df)
    digests = {row[0]: row[1:5] for row in rows(compute_chat_digests(chats_df))}

    assert max(len(part_turns) for _, _, part_turns, _ in parts) == 7
    for conv_id in {turn[0] for turn in turns}:
        expected = sorted(
            (n is None, n or 0, r or "", t or "")
            for c, n, r, t in turns
            if c == conv_id
        )
        conv_parts = [row for row in parts if row[0] == conv_id]
        assert [turn for _, _, part_turns, _ in conv_parts for turn in part_turns] == [
            turn[2:] for turn in expected
        ]
        assistant_text = "".join(t for *_, r, t in expected if r == "assistant")
        assert "".join(row[3] for row in conv_parts) == assistant_text
        serialized = "".join(f"{r}\n{t}\n" for *_, r, t in expected)
        turns_digest, assistant_digest = (
            sha256(text.encode()).hexdigest() for text in (serialized, assistant_text)
        )
        assert digests[conv_id] == (
            len(expected),
            turns_digest,
            len(assistant_text),
            assistant_digest,
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(format_chats(table_to_records(spark.createDataFrame([], TURN_SCHEMA))))
        == []
    )

"""Tests for chat event replay and templating. All chat turns are synthetic."""

import random

import pytest

from histmart.llm.chat import (
    ChatTemplate,
    replay_events,
    parse_conversations,
    render_conversations,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

_MESSAGE_KEY_SCHEMA = "conv_id long, turn long, message_id int"


def make_events_df(spark, rows):
    events = spark.createDataFrame(
        rows, f"{_MESSAGE_KEY_SCHEMA}, seq long, kind string, role string, text string"
    )
    return with_conflicting_columns(events, "last_reset", "base", "deltas")


def make_messages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, f"{_MESSAGE_KEY_SCHEMA}, role string, text string"),
        "part_no",
        "body",
    )


def test_replay_builds_final_messages_regardless_of_arrival_order(spark):
    events_by_final_text = {
        "Hello there": [
            (1, "start", "Hel"),
            (2, "delta", "lo"),
            (2, "delta", "lo"),
            (10, "delta", " there"),
        ],
        "fixed": [(1, "start", "fxied"), (2, "edit", "fixd"), (3, "edit", "fixed")],
        "second try": [
            (1, "start", ""),
            (2, "delta", "first"),
            (3, "regenerate", None),
            (4, "delta", "second try"),
        ],
        None: [(1, "start", "oops"), (2, "delete", None), (3, "delta", "late")],
        "back": [(1, "delete", None), (2, "edit", "back")],
        "no start": [(1, "delta", "no "), (2, "delta", "start"), (3, "typing", "...")],
        "a a ": [(None, None, None), (1, "delta", "a "), (2, "delta", "a ")],
        "bxy": [
            (1, "delta", "y"),
            (1, "delta", "x"),
            (1, "edit", "a"),
            (1, "edit", "b"),
            (None, "delta", "early"),
        ],
    }
    rows = [
        (None, turn, 0, seq, kind, None if index else "assistant", text)
        for turn, events in enumerate(events_by_final_text.values())
        for index, (seq, kind, text) in enumerate(events)
    ]
    random.Random(0).shuffle(rows)
    expected = [
        (None, turn, 0, "assistant", text)
        for turn, text in enumerate(events_by_final_text)
        if text is not None
    ]
    assert_same_rows(replay_events(make_events_df(spark, rows)), expected)


def test_template_delimits_turns_and_loss_spans_cover_only_assistant_text(spark):
    rows = [(1, 1, 0, "assistant", "🙂</s>"), (1, 0, 0, "user", "a\\b")]
    (row,) = render_conversations(make_messages_df(spark, rows)).collect()
    assert row.formatted == (
        r"<|im_start|>user<|im_sep|>a\\b<|im_end|><|im_start|>assistant<|im_sep|>🙂<\/s><|im_end|>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == [r"🙂<\/s>"]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>", ("<s>",))]
)
def test_adversarial_turns_round_trip_across_parts(spark, template):
    rng = random.Random(1)
    fragments = [
        *ChatTemplate().controls,
        "\\",
        "\\\\",
        "<",
        "<|",
        "|>",
        "[",
        "$1",
        "\n",
        "<\\|im_end|>",
        "ok",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    turns = [
        (
            rng.choice(["user", "assistant", None, template.separator + "assistant"]),
            text,
        )
        for text in texts
    ]
    messages = make_messages_df(
        spark, [(1, turn, 0, *row) for turn, row in enumerate(turns)]
    )
    rendered = render_conversations(messages, template, turns_per_part=50)
    parts = parse_conversations(rendered, template).orderBy("part_no").collect()

    assert max(len(part.turns) for part in parts) == 50
    assert [tuple(turn) for part in parts for turn in part.turns] == [
        (role or "", text or "") for role, text in turns
    ]
    assistant_texts = [text or "" for role, text in turns if role == "assistant"]
    assert "".join(part.loss_text for part in parts) == "".join(assistant_texts)
    formatted = "".join(part.formatted for part in parts)
    assert list(map(formatted.count, template.controls)) == [len(turns)] * 3 + [
        0
    ] * len(template.reserved)


def test_handles_ties_duplicates_and_null_turns(spark):
    rows = [
        (1, None, 0, "user", "last"),
        (1, 0, 1, "user", "a"),
        (1, 0, 0, "user", "c"),
        *[(1, 0, 0, "user", "b")] * 2,
    ]
    parts = parse_conversations(
        render_conversations(make_messages_df(spark, rows))
    ).select("part_no", "turns.text")
    assert_same_rows(parts, [(0, ["b", "b", "c", "a"]), (None, ["last"])])
    assert (
        render_conversations(replay_events(make_events_df(spark, []))).collect() == []
    )


def test_rejects_control_tokens_vulnerable_to_injection():
    with pytest.raises(ValueError):
        ChatTemplate(closing="<<end>>")

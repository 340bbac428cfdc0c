"""Tests for chat event replay and conversation rendering. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from pharmalake.llm.chat import ChatTemplate, apply_message_events, render_conversations
from pharmalake.sources.constants import constant_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    with_conflicting_columns,
)

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"


def log(spark, rows):
    return with_conflicting_columns(
        constant_rows(spark, rows, EVENTS_SCHEMA), "part age body start"
    )


def test_applies_events_and_renders_conversation(spark):
    events = [
        (1, 0, 0, 1, "message", "user", "Helo"),
        (1, 1, 1, 2, "message", "assistant", None),
        (1, 1, 1, 3, "delta", None, "Wh"),
        (1, 0, 0, 4, "edit", None, "Hello </s>"),
        (1, 1, 1, 5, "regenerate", None, None),
        (1, 1, 1, 5, "delta", None, "Hi "),
        (1, 1, 1, 6, "delta", None, "😀"),
        (1, 1, 1, 7, "heartbeat", None, "x"),
        (1, 2, 2, 8, "message", "user", "oops"),
        (1, 2, 2, 9, "delete", None, None),
    ]
    messages_df = apply_message_events(log(spark, events[::-1] * 2))
    [part] = render_conversations(messages_df).collect()
    assert part[:4] == (
        1,
        0,
        2,
        "<|user|>\nHello <\\/s></s>\n<|assistant|>\nHi 😀</s>\n",
    )
    assert [
        part.formatted[start : start + length] for start, length in part.loss_spans
    ] == ["Hi 😀"]
    assert render_conversations(messages_df, train_turn_end=True).head().loss_spans[
        0
    ].length == len("Hi 😀</s>")
    assert get_physical_plan(render_conversations(messages_df)).count("Exchange") == 1


def test_shuffled_duplicate_events_match_sequential_replay(spark):
    rng = random.Random(9)
    kinds = rng.choices(
        ["delta", "message", "edit", "regenerate", "delete", None],
        [12, 1, 1, 1, 1, 1],
        k=4000,
    )
    events = [
        (rng.randrange(5), rng.randrange(40), 0, seq, kind, "user", f"{seq} ")
        for seq, kind in enumerate(kinds)
    ]
    expected = defaultdict(str)
    for conv_id, turn, _, _, kind, _, text in events:
        if kind == "delta" and expected[conv_id, turn] is not None:
            expected[conv_id, turn] += text
        elif kind not in ("delta", None):
            expected[conv_id, turn] = None if kind == "delete" else text
    messages = apply_message_events(
        log(spark, rng.sample(events * 2, 8000)), turns_per_part=8
    ).collect()
    assert {(row.conv_id, row.turn): row.text for row in messages} == {
        key: text for key, text in expected.items() if text
    }


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|start|>", "<|body|>", "<|end|>", ("<|",))],
)
def test_text_round_trips_and_special_tokens_are_escaped(spark, template):
    rng = random.Random(2)
    fragments = [*template.marks, *"\\<|>/s[\n"]
    adversarial = [
        "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(200)
    ]
    turns = [
        ("assistant", text)
        for text in (*EDGE_CASE_TEXTS, *adversarial, "long " * 100_000)
    ] + list(zip(adversarial, adversarial))
    events_df = log(
        spark,
        [(1, turn, 0, 0, "message", *message) for turn, message in enumerate(turns)],
    )
    formatted = col("formatted")
    columns = (
        formatted,
        template.read_turns(formatted),
        template.read_spans(formatted, col("loss_spans")),
    )
    [(text, parsed_turns, loss_texts)] = (
        render_conversations(apply_message_events(events_df, 1000), template)
        .select(*columns)
        .collect()
    )
    assert parsed_turns == [(role, text or "") for role, text in turns]
    assert loss_texts == [text or "" for role, text in turns if role == "assistant"]
    assert text.count(template.turn_end) == len(turns) and "[INST]" not in text


def test_rendered_parts_concatenate_to_full_conversation(spark):
    events_df = log(
        spark, [(1, turn, 0, 0, "message", "user", str(turn)) for turn in range(1000)]
    )
    parts = sorted(
        render_conversations(
            apply_message_events(events_df, turns_per_part=100)
        ).collect()
    )
    assert [part.n_turns for part in parts] == [100] * 10
    assert (
        "".join(part.formatted for part in parts)
        == render_conversations(apply_message_events(events_df, 1000)).head().formatted
    )


def test_handles_nulls_ties_and_empty_input(spark):
    tied_events = [
        (1, 0, 0, 0, "message", "user", "b"),
        (1, 0, 1, 0, "message", "user", "a"),
    ]
    events_df = log(
        spark,
        [*tied_events, (None, None, None, None, "message", None, None), (None,) * 7],
    )
    actual = {
        row[:2]: row.formatted
        for row in render_conversations(apply_message_events(events_df)).collect()
    }
    assert actual == {
        (1, 0): "<|user|>\na</s>\n<|user|>\nb</s>\n",
        (None, None): "<||>\n</s>\n",
    }
    assert not render_conversations(apply_message_events(events_df.limit(0))).collect()

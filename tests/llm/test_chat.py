"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from clinlake.llm.chat import (
    EVENT_SCHEMA,
    format_conversations,
    digest_conversations,
    turns_to_events,
)
from clinlake.llm.chat_template import COMMON_CONTROL_TOKENS, ChatTemplate
from tests.llm.corpus import collect_by_id, with_conflicting_columns
from tests.support import multiset, create_df, collect_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
TEXT_FRAGMENTS = [
    *COMMON_CONTROL_TOKENS,
    TEMPLATE.start,
    TEMPLATE.separator,
    TEMPLATE.end,
    "\\",
    "<",
    "|",
    "[",
    "\n",
    "é",
    "/s>",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)


def compute_expected_digests(
    conv_id: int | None, turns: list[tuple[str, str]]
) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, assistant_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    )
    return conv_id, len(turns), transcript_digest, len(assistant_text), assistant_digest


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_template_round_trips_turns_and_escapes_control_tokens(turns):
    assert (
        list(TEMPLATE.parse("".join("".join(TEMPLATE.render(*turn)) for turn in turns)))
        == turns
    )
    assert not any(
        token in TEMPLATE.escape(text)
        for _, text in turns
        for token in COMMON_CONTROL_TOKENS
    )


def test_rejects_ambiguous_markers():
    with pytest.raises(ValueError, match="first character"):
        ChatTemplate("##", "<a>", "<b>")


def test_reconstructs_final_messages_from_out_of_order_events():
    events = [
        (1, 0, 0, 1, "message", "user", "Helo"),
        (1, 1, 0, 2, "message", "assistant", None),
        (1, 1, 0, 3, "delta", None, "Wrong"),
        (1, 0, 0, 4, "edit", None, "Hello </s>"),
        (1, 1, 0, 5, "regenerate", None, ""),
        (1, 1, 0, 6, "delta", None, "ha"),
        (1, 1, 0, 6, "delta", None, "ha"),
        (1, 1, 0, 7, "delta", None, "ha [IN"),
        (1, 1, 0, 10, "delta", None, "ST]"),
        (1, 1, 0, 11, "rating", None, "five stars"),
        (1, 2, 0, 12, "message", "user", "never mind"),
        (1, 2, 0, 13, "delete", None, None),
        (1, 2, 0, 14, "edit", None, "too late"),
        (2, 0, 0, 1, "delta", "assistant", "start lost"),
        (2, 0, 1, 2, "delete", None, None),
        (2, 0, 1, 3, "regenerate", "tool", "back"),
        (3, 0, 0, 1, "message", "user", "gone"),
        (3, 0, 0, 2, "delete", None, None),
    ]
    random.Random(0).shuffle(events)
    rows = collect_by_id(
        format_conversations(create_df(EVENT_SCHEMA, events).repartition(4)), "conv_id"
    )
    assert rows[1]["formatted"] == (
        r"<|im_start|>user<|im_sep|>Hello <\/s><|im_end|><|im_start|>assistant<|im_sep|>haha [\INST]<|im_end|>"
    )
    assert [
        rows[1]["formatted"][span["start"] : span["end"]]
        for span in rows[1]["loss_spans"]
    ] == [r"haha [\INST]"]
    assert list(TEMPLATE.parse(rows[2]["formatted"])) == [
        ("assistant", "start lost"),
        ("tool", "back"),
    ]
    assert [
        (rows[conv_id]["n_turns"], rows[conv_id]["whole"]) for conv_id in (1, 2, 3)
    ] == [(2, 1), (2, 1), (0, 1)]


def test_splits_oversized_conversation_without_data_loss():
    turns = [
        ("assistant" if turn % 2 else "user", f"turn {turn} <s>")
        for turn in range(3_000)
    ]
    rows = [(7, turn - 5, *message) for turn, message in enumerate(turns)] + [
        (8, 0, "user", "hi"),
        (9, 900, "a", "b"),
    ]
    formatted_df = format_conversations(
        turns_to_events(create_df(TURNS_SCHEMA, rows)), part_chars=2_000
    )
    parts = formatted_df.toArrow().to_pylist()
    assert [part["conv_id"] for part in parts if part["whole"]] == [8]
    assert max(len(part["formatted"]) for part in parts) < 2_100
    expected = multiset(
        compute_expected_digests(7, turns),
        compute_expected_digests(8, [("user", "hi")]),
        compute_expected_digests(9, [("a", "b")]),
    )
    assert (
        collect_rows(digest_conversations(formatted_df).drop("formatted_chars"))
        == expected
    )


def test_handles_nulls_ties_duplicates_and_very_long_turn():
    long_text = "😀</s>\\" * 400_000
    rows = [
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (1, None, None, "first"),
    ]
    rows += [
        (1, 2, "assistant", None),
        (None, 0, "user", ""),
        (None, 500, "user", "z"),
        (2, 0, "assistant", long_text),
    ]
    events_df = with_conflicting_columns(
        turns_to_events(
            with_conflicting_columns(create_df(TURNS_SCHEMA, rows), "kind", "seq")
        ),
        "section",
        "continued",
    )
    assert collect_rows(
        digest_conversations(format_conversations(events_df)).drop("formatted_chars")
    ) == multiset(
        compute_expected_digests(
            1,
            [
                ("", "first"),
                ("user", "a"),
                ("user", "a"),
                ("user", "b"),
                ("assistant", ""),
            ],
        ),
        compute_expected_digests(None, [("user", ""), ("user", "z")]),
        compute_expected_digests(2, [("assistant", long_text)]),
    )


def test_empty_event_log_returns_no_rows():
    assert (
        digest_conversations(
            format_conversations(create_df(EVENT_SCHEMA, []))
        ).collect()
        == []
    )

"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm.chat import compute_conversation_digests, format_conversations
from marketlens.llm.chat_template import ChatTemplate, Message
from marketlens.session import create_literal_df
from tests.llm.corpora import with_clashing_columns
from tests.support import rows

TEMPLATE = ChatTemplate()
CONTROL_TOKENS = ["<s>", "</s>", "[SAYS]", "[INST]", "[/INST]"]
EVENT_SCHEMA = """
    conv_id long, turn long, seq long, kind string, role string, text string, start int, stop int"""

adversarial_text = st.lists(
    st.sampled_from([*CONTROL_TOKENS, *"\\<[/s>]\n🙂", "INST]", "assistant"])
).map("".join)


def event(turn, seq, kind, text=None, role=None, start=None, stop=None, conv_id=1):
    return conv_id, turn, seq, kind, role, text, start, stop


def log_of(spark, events):
    shuffled = random.Random(14).sample(events, len(events))
    return with_clashing_columns(
        create_literal_df(spark, shuffled, EVENT_SCHEMA)
    ).repartition(3)


def final_messages(spark, events):
    formatted_rows = rows(
        format_conversations(log_of(spark, events)), "conv_id", "text"
    )
    return {conv_id: TEMPLATE.parse(text) for conv_id, text in formatted_rows}


@given(st.lists(st.builds(Message, adversarial_text, adversarial_text)))
@settings(deadline=None, database=None)
def test_template_escapes_control_tokens_and_round_trips(messages):
    text, loss_spans = TEMPLATE.render(messages)
    assert TEMPLATE.parse(text) == messages
    assert [text.count(token) for token in CONTROL_TOKENS] == [len(messages)] * 3 + [
        0,
        0,
    ]
    loss_texts = [TEMPLATE.unescape(text[start:stop]) for start, stop in loss_spans]
    assert loss_texts == [content for role, content in messages if role == "assistant"]


def test_template_rejects_unsafe_markers_and_malformed_text():
    with pytest.raises(ValueError, match="reversibly"):
        ChatTemplate(turn_end="##")
    with pytest.raises(ValueError, match="no whole turn"):
        TEMPLATE.parse("<s>user[SAYS]cut off")


def test_applies_deltas_edits_regenerations_and_deletions_in_order(spark):
    events = [
        event(0, 1, "message", "Whot is 🙂?", "user"),
        event(1, 2, "message", None, "assistant"),
        event(1, 3, "delta", "No "),
        event(1, 4, "delta", "idea."),
        event(0, 5, "edit", "a", start=2, stop=3),
        event(1, 6, "regenerate"),
        event(1, 7, "delta", "A "),
        event(1, 8, "delta", "smile."),
        event(2, 9, "message", "Oops", "user"),
        event(2, 10, "delete"),
        event(2, 11, "delta", "late"),
        event(3, 12, "message", "Thx", "user"),
        event(3, 13, "edit", "Thanks"),
    ]
    expected = [("user", "What is 🙂?"), ("assistant", "A smile."), ("user", "Thanks")]
    assert final_messages(spark, events + events[2:8]) == {1: expected}


def test_handles_edge_case_events_and_empty_input(spark):
    long_text = "word " * 500_000
    events = [
        event(None, None, "delta", "first"),
        event(0, 1, "message", "b", "user"),
        event(0, 1, "message", "a", "user"),
        event(0, 2, "edit", "!", start=99, stop=-1),
        event(0, 3, "ping", "ignored"),
        event(1, 4, None, "ignored"),
        event(0, 1, "message", long_text, "assistant", conv_id=None),
        event(0, 1, "delete", conv_id=2),
    ]
    expected = {
        1: [("", "first"), ("user", "a!")],
        None: [("assistant", long_text)],
        2: [],
    }
    assert final_messages(spark, events) == expected
    assert compute_conversation_digests(
        format_conversations(log_of(spark, []))
    ).isEmpty()


def test_long_conversation_is_segmented_without_changing_its_digest(spark):
    turns = [(("user", "assistant")[n % 2], f"</s>{n}") for n in range(5000)]
    events = [
        event(n, n, "message", text, role) for n, (role, text) in enumerate(turns)
    ]
    formatted_df = format_conversations(log_of(spark, events), turns_per_segment=100)
    assert rows(formatted_df, "n_turns") == [(100,)] * 50

    def sha256(parts):
        return hashlib.sha256("".join(parts).encode()).hexdigest()

    answers = [text for _, text in turns[1::2]]
    transcript_digest = sha256(f"{role}\n{text}\n" for role, text in turns)
    rendered, _ = TEMPLATE.render(turns)
    assert rows(compute_conversation_digests(formatted_df)) == [
        (
            1,
            5000,
            transcript_digest,
            len("".join(answers)),
            sha256(answers),
            len(rendered),
        )
    ]

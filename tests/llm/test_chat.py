"""Tests for chat formatting. All turns and attachment URIs are synthetic."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm import chat
from reelkin.llm.chat import audit_chats, format_chats
from reelkin.llm.chat_template import (
    CONTROL_STRINGS,
    AttachmentTokenConfig,
    ChatRenderer,
    escape,
    parse_turns,
    unescape,
)
from reelkin.llm.corpus import SCHEMAS
from tests.llm.samples import LONG_TEXT, with_conflicting_columns
from tests.support import make_df, rows

FRAGMENTS = [*CONTROL_STRINGS, "\\", "[", "<", "INST]", "/s>", "\n", "é"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT,
            st.lists(ADVERSARIAL_TEXT, max_size=3),
        ),
        max_size=4,
    )
)
def test_escaping_prevents_turn_injection_from_text_or_role(turns):
    renderer = ChatRenderer(AttachmentTokenConfig())
    for role, texts in turns:
        renderer.visit_turn(role, [{"type": "text", "text": text} for text in texts])
        assert not any(control in escape("".join(texts)) for control in CONTROL_STRINGS)
    assert list(parse_turns(renderer.text)) == [
        (role, "".join(texts)) for role, texts in turns
    ]
    loss_texts = [
        unescape(renderer.text[span["start"] : span["stop"]])
        for span in renderer.loss_spans
    ]
    assert loss_texts == [
        "".join(texts) for role, texts in turns if role == "assistant" and any(texts)
    ]


def test_attachments_become_placeholders_with_references_and_token_counts(
    spark, tokenizer, library_ids
):
    part_schema = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
    question = [
        {"type": "image", "uri": "cat.png", "width": 56, "height": 29},
        {"type": "text", "text": "an <image>?"},
        None,
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
        {"type": "document", "uri": "vet.pdf", "pages": 2},
    ]
    answer = [{"type": "text", "text": "Yes"}, {"type": "image"}, {"text": "!"}]
    turns = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (1, 2, "user", None),
    ]
    turns_df = make_df(
        spark, f"conv_id int, turn int, role string, parts array<{part_schema}>", turns
    )
    [row] = format_chats(turns_df, tokenizer).collect()

    assert (
        row.text
        == "[INST]<image>an <\\image>?<audio><document>[/INST]<s>Yes<image>!</s>[INST][/INST]"
    )
    expected = [
        ("image", "cat.png", 4),
        ("audio", "purr.wav", 38),
        ("document", "vet.pdf", 1024),
        ("image", None, 256),
    ]
    assert [(a.type, a.uri, a.n_tokens) for a in row.attachments] == expected
    assert all(row.text.startswith(f"<{a.type}>", a.position) for a in row.attachments)
    assert [row.text[start:stop] for start, stop in row.loss_spans] == ["Yes", "!"]
    assert row.n_tokens == 6 + 1322 + sum(
        len(library_ids(text)) for text in ("an <\\image>?", "Yes", "!")
    )


def test_edge_case_and_large_conversations_round_trip(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(chat, "CHARS_PER_SEGMENT", 5000)
    conversations = {
        None: [(0, "user", "no id")],
        1: [
            (None, "tool", "first"),
            (0, None, None),
            (1, "assistant", "a"),
            (1, "assistant", "a"),
            (1, "user", ""),
        ],
        2: [(0, "assistant", LONG_TEXT), (1, "assistant", "\U0001f600\\</s>")],
        3: [
            (turn, ("user", "assistant")[turn % 2], f"turn {turn}")
            for turn in range(2500)
        ],
    }
    input_rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    segments = format_chats(
        with_conflicting_columns(make_df(spark, SCHEMAS["conversations"], input_rows)),
        tokenizer,
    )
    assert max(len(row.text) for row in segments.filter("conv_id = 3").collect()) < 5100

    audits = {row.conv_id: row for row in audit_chats(segments).collect()}
    assert audits.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        assert audits[conv_id][1:5] == (
            len(turns),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
        )


def test_empty_input_returns_no_conversations(spark, tokenizer):
    assert (
        rows(
            audit_chats(
                format_chats(make_df(spark, SCHEMAS["conversations"], []), tokenizer)
            )
        )
        == []
    )

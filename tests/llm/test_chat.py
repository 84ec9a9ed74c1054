"""Chat formatting: folding, reversible escapes, digests by brute force."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from vitrine.llm.chat import digest_conversations, format_conversations, message_events, parse_turn, render_turn

texts = st.text(alphabet=st.sampled_from(list("\\#<>/:tunr \nAé")), max_size=30)


@given(texts, texts)
def test_a_turn_reads_back_whatever_it_says(role, text):
    formatted, start, end = render_turn(role, text)
    assert parse_turn(formatted) == (role, text)
    assert "###" not in formatted[4:] and formatted.index("</turn>") == len(formatted) - 8


def test_events_fold_into_final_messages(spark):
    # A made-up log: deltas, a regeneration, an edit, rows out of order, a repeated turn number.
    rows = [
        (1, 1, 3, "delta", None, "lo"), (1, 0, 1, "message", "user", "Hi"), (1, 1, 2, "delta", "assistant", "hal"),
        (1, 1, 4, "regenerate", None, None), (1, 1, 5, "delta", None, "Good "), (1, 1, 6, "delta", None, "day"),
        (1, 0, 9, "edit", None, "Hello"), (2, 0, 0, "message", None, None), (2, 0, 0, "message", "user", "x"),
    ]
    events = spark.createDataFrame(rows, "conv_id long, turn long, seq long, kind string, role string, text string")
    got = sorted((r.conv_id, r.position, *parse_turn(r.text)) for r in format_conversations(events).collect())
    assert got == [(1, 0, "user", "Hello"), (1, 1, "assistant", "Good day"), (2, 0, "", ""), (2, 1, "user", "x")]


def test_digests_equal_hashes_of_the_turns(spark, odd):
    table = spark.read.parquet(f"{odd}/conversations.parquet")
    conversations: dict[int, list] = {}
    for r in table.collect():
        conversations.setdefault(r.conv_id, []).append((r.turn is not None, r.turn or 0, r.role is not None, r.role or "", r.text is not None, r.text or ""))
    result = {r.conv_id: r for r in digest_conversations(format_conversations(message_events(table))).collect()}
    assert result.keys() == conversations.keys()
    for conv_id, rows in conversations.items():
        turns = [(r[3], r[5]) for r in sorted(rows)]
        learned = "".join(t for role, t in turns if role == "assistant")
        r = result[conv_id]
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_empty_log(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert digest_conversations(format_conversations(message_events(empty))).count() == 0

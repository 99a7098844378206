"""Tests for chat deduplication and formatting. All chat turns are synthetic."""

import random
from collections import defaultdict

import pyarrow as pa

from orderloom.llm.chat import ChatTemplate, format_chats
from tests.comparison import assert_same_rows
from tests.llm.corpus import LONG_TEXT, make_df

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
PLAIN_TEMPLATE = ChatTemplate(opening="", separator=":", closing=";")


def test_keeps_longest_snapshot_per_branch(spark):
    prefix = [("user", "Hi"), ("assistant", "Héllo 🍲")]
    chats = {
        1: prefix[:1],
        2: prefix,
        3: [*prefix, ("user", "Bye")],
        4: [prefix[0], ("assistant", "Yes?")],
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in chats.items()
        for turn, message in enumerate(chat)
    ]
    first, second = sorted(format_chats(make_df(spark, rows, TURN_SCHEMA)).collect())
    assert (first.conv_id, first.n_turns, second.conv_id) == (3, 3, 4)
    assert (
        second.text
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nYes?<|im_end|>\n"
    )
    assert [first.text[start:end] for start, end in first.loss_spans] == [
        "Héllo 🍲<|im_end|>\n"
    ]


def test_random_chats_match_brute_force_reference(spark, as_if_large):
    rng = random.Random(3)
    messages = [("user", "a"), ("assistant", "a"), ("user", "b")]
    chats = {
        conv_id: tuple(rng.choices(messages, k=rng.randint(1, 6)))
        for conv_id in range(300)
    }
    chats[300] = tuple(rng.choices(messages, k=700))
    chats[301] = chats[300][:699]
    rows = [
        (n, (1 + n % 3) * turn - n, *message)
        for n, chat in chats.items()
        for turn, message in enumerate(chat)
    ]

    ids_by_chat = defaultdict(list)
    for conv_id, chat in chats.items():
        if not any(
            len(other) > len(chat) and other[: len(chat)] == chat
            for other in chats.values()
        ):
            ids_by_chat[chat].append(conv_id)
    expected = [
        (
            min(ids),
            start // 4,
            len(chat),
            len(ids),
            "".join(f"{role}:{text};" for role, text in chat[start : start + 4]),
        )
        for chat, ids in ids_by_chat.items()
        for start in range(0, len(chat), 4)
    ]
    assert_same_rows(
        format_chats(
            make_df(spark, rows, TURN_SCHEMA), PLAIN_TEMPLATE, segment_turns=4
        ).drop("loss_spans"),
        expected,
    )


def test_handles_duplicates_nulls_ties_and_long_text(spark):
    rows = [
        *[(1, 0, "user", "again")] * 3,
        (1, None, "assistant", "last"),
        (1, 5, None, None),
        (2, 0, "user", LONG_TEXT),
        *(
            (conv_id, 0, "user", text)
            for conv_id, text in [(3, "x"), (3, "y"), (4, "y"), (4, "x")]
        ),
        (None, 0, "user", "astray"),
    ]
    deduped_chat, long_chat, tied_chat = sorted(
        format_chats(make_df(spark, rows, TURN_SCHEMA), PLAIN_TEMPLATE).collect()
    )
    assert (deduped_chat.text, long_chat.text) == (
        "user:again;unknown:;assistant:last;",
        f"user:{LONG_TEXT};",
    )
    assert (tied_chat.conv_id, tied_chat.copies, sorted(tied_chat.text.split(";"))) == (
        3,
        2,
        ["", "user:x", "user:y"],
    )


def test_empty_table(spark):
    assert format_chats(make_df(spark, [], TURN_SCHEMA)).isEmpty()

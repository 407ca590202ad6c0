"""Tests for threading replies by quoted text. All chat turns are synthetic."""

import random

import pytest

from tests.llm.corpus import create_corpus_df
from tests.support import get_executed_plan
from visitmill.llm.quotations import format_chats, thread_messages

THREAD = [
    "Which oil suits a wok? And how hot should it get?",
    "> Which oil suits a wok?\nPeanut oil.",
    "On Monday, Kim wrote:\r\n\r\n> AND HOW HOT\r\n>  should it get\r\nUntil it smokes.",
    ">> Which oil suits a wok?\n> Peanut oil.\nI am allergic. 2 > 1",
    "Then take canola.",
    " > > Until it smokes.\n > A lost message.\nThat is too hot.",
    "> Peanut oil.\n> That is too hot.",
]


def test_links_replies_to_quoted_messages(spark):
    rows = [
        (1, 10 * turn, "user" if turn % 2 else None, text)
        for turn, text in enumerate(THREAD)
    ]
    threaded_df = thread_messages(
        create_corpus_df(
            spark,
            "conversations",
            [*rows, rows[1], (2, 0, "user", "> Peanut oil.\nHi")],
        )
    )
    part1, part2, other_chat = sorted(
        format_chats(threaded_df, messages_per_part=5).collect()
    )
    assert [
        (msg.message_no, msg.reply_to, msg.by_quote, msg.text)
        for msg in part1.messages + part2.messages
    ] == [
        (0, None, False, THREAD[0]),
        (1, 0, True, "Peanut oil."),
        (3, 1, True, "I am allergic. 2 > 1"),
        (4, 3, False, "Then take canola."),
        (2, 0, True, "Until it smokes."),
        (5, 2, True, "That is too hot."),
        (6, 5, True, ""),
    ]
    assert part2.text == "<|user|>\nThat is too hot.<|end|>\n<|unknown|>\n<|end|>\n"
    assert (other_chat.conv_id, other_chat.text) == (2, "<|user|>\nHi<|end|>\n")


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize(
    "short_thread", [0, 40, 60], ids=["by tours", "both ways", "by paths"]
)
def test_orders_large_trees_depth_first_without_python_udfs(spark, short_thread):
    rng = random.Random(11)
    parents = {
        0: [None],
        1: [None, *range(39)],
        2: [None, *[0] * 39],
        3: [None, *(rng.randrange(node) for node in range(1, 60))],
    }

    def walk(tree, node, depth):
        yield node, parents[tree][node], depth
        for child, parent in enumerate(parents[tree]):
            if parent == node:
                yield from walk(tree, child, depth + 1)

    rows = [
        (tree, 1000 * node - 9000, "user", f"> Message {parent}.\nMessage {node}.")
        for tree in parents
        for node, parent in enumerate(parents[tree])
    ]
    threaded_df = thread_messages(
        create_corpus_df(spark, "conversations", rng.sample(rows, len(rows))),
        short_thread,
    )
    result_df = threaded_df.select(
        "conv_id", "position", "message_no", "reply_to", "depth"
    )
    expected = [
        (tree, position, *node)
        for tree in parents
        for position, node in enumerate(walk(tree, 0, 0))
    ]
    assert sorted(result_df.collect()) == expected
    assert "Python" not in get_executed_plan(result_df)


def test_numbers_messages_with_null_conv_id_and_turn_across_tasks(spark):
    rows = [
        (None, 0, "user", "The question."),
        *((None, None, "user", f"> the question\nNo {n}") for n in range(30)),
    ]
    threaded_df = thread_messages(
        create_corpus_df(spark, "conversations", [*rows, (7, 3, "user", "Apart.")]),
        short_thread=10,
    )
    actual = threaded_df.select(
        "conv_id", "position", "message_no", "reply_to"
    ).collect()
    assert set(actual) == {
        (7, 0, 0, None),
        (None, 0, 0, None),
        *((None, n, n, 0) for n in range(1, 31)),
    }


def test_preserves_messages_with_null_or_duplicate_turns(spark):
    rows = [
        (None, None, None, None),
        (None, 5, "user", "x " * 50_000),
        (None, 5, "assistant", "b"),
        (None, 5, "b"),
    ]
    actual = (
        thread_messages(create_corpus_df(spark, "conversations", rows))
        .orderBy("position")
        .collect()
    )
    assert [(row.turn, row.reply_to) for row in actual] == [
        (5, None),
        (5, 0),
        (5, 1),
        (None, 2),
    ]
    assert sorted(len(row.text) for row in actual) == [0, 0, 1, 99_999]

"""Tests for quote parsing, attribution and removal, and for threading replies into dialogues.

All messages in this file are synthetic.
"""

import random
import re

from pyspark.sql.functions import col, lit, struct

from panelcast.llm.queries import chat_transcripts
from panelcast.llm.quotations import (
    split_passages,
    thread_messages,
    render_transcripts,
    strip_quoted_passages,
)
from tests.llm.corpus import documents, create_df, generate_text
from tests.support import group_rows, get_query_plan, collect_rows, read_table_rows

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def test_parses_quote_levels_attributions_and_code_blocks(spark):
    cases = {
        "Ann wrote:\r\n>> a\r\n> > b\n > c\n\nmine\n>d\nmore\n": (
            [0, 2, 1, 0, 1, 0],
            "mine\nmore",
        ),
        "```\n>>> 1 + 1\n```\n> quoted": ([0, 1], "```\n>>> 1 + 1\n```"),
        " 2 > 1, as I wrote:\n": ([0], " 2 > 1, as I wrote:\n"),
        "> only a quote": ([1], ""),
        "": ([0], ""),
        None: ([0], None),
        "> q\nown\n" * 20_000: ([1, 0] * 20_000, "\n".join(["own"] * 20_000)),
    }
    text = col("text")
    parsed_df = documents(spark, list(cases)).select(
        "text", split_passages(text)["level"], strip_quoted_passages(text)
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == cases


def test_threading_handles_branches_partial_quotes_and_edge_cases(spark):
    rows = [
        (1, 10, "ann", "Is the build broken? It fails for me since Monday."),
        (1, 20, "bob", "Ann wrote:\n> it FAILS for me\n> since monday\nWorks here."),
        (1, 30, "cy", "> Is the build broken?\nYes."),
        (
            1,
            40,
            "ann",
            "> > It fails for me since Monday.\n> Works here.\nWhich version?",
        ),
        (1, 50, "bob", "> Never said by anyone.\n> Said only later.\nThe latest."),
        (1, 60, None, "Said only later."),
        (2, None, "dee", None),
        (2, 1, "eve", "> Works here.\nWrong thread."),
        (None, 0, "ann", "Hello."),
        (None, 0, "bob", "Hello."),
    ]
    messages = create_df(spark, rows + rows[:2], MESSAGES_SCHEMA).withColumns(
        dict.fromkeys(("key", "number"), lit("other"))
    )
    threaded_df = thread_messages(messages)
    rows_by_key = {
        (row["conv_id"], row["turn"]): row for row in collect_rows(threaded_df)
    }
    assert [rows_by_key[1, turn]["reply_to"] for turn in range(10, 70, 10)] == [
        None,
        10,
        10,
        20,
        40,
        50,
    ]
    assert rows_by_key[1, 40]["quotes"] == [
        {"level": 2, "source_turn": 10},
        {"level": 1, "source_turn": 20},
    ]
    assert rows_by_key[1, 50]["quotes"] == rows_by_key[2, 1]["quotes"] == []

    parts = (
        render_transcripts(threaded_df, messages_per_part=3)
        .orderBy("dialogue", "part")
        .drop("dialogue")
        .collect()
    )
    assert parts[0][:5] == (None, 0, None, [0, 0], 0)
    assert parts[1:] == [
        (
            1,
            0,
            None,
            [10, 20, 40],
            3,
            f"ann: {rows[0][3]}\n\nbob: Works here.\n\nann: Which version?",
        ),
        (1, 1, 40, [50, 60], 0, "bob: The latest.\n\nSaid only later."),
        (1, 0, 10, [30], 1, "cy: Yes."),
        (2, 0, None, [None, 1], 0, "dee: \n\neve: Wrong thread."),
    ]


def test_reconstructs_reply_tree_of_large_conversation(spark):
    rng = random.Random(0)
    bodies = [f"{generate_text(8, turn)} number {turn}." for turn in range(3000)]
    parents = [
        None,
        *(
            rng.choices([t - 1, 0, rng.randrange(t)], [12, 6, 1])[0]
            for t in range(1, 3000)
        ),
    ]
    texts = [
        text if parent is None else f"> {bodies[parent]}\n{text}"
        for text, parent in zip(bodies, parents)
    ]
    threaded_df = thread_messages(
        create_df(
            spark,
            [(7, turn, "user", text) for turn, text in enumerate(texts)],
            MESSAGES_SCHEMA,
        )
    )
    positions, seen_parents = [], {None}
    for turn, parent in enumerate(parents):
        positions.append(
            (turn + 1, 0)
            if parent in seen_parents
            else (positions[parent][0], positions[parent][1] + 1)
        )
        seen_parents.add(parent)
    results = (
        threaded_df.orderBy("turn")
        .select("reply_to", "text", struct("dialogue", "position"))
        .collect()
    )
    assert results == list(zip(parents, bodies, positions))


def test_conversations_without_quotes_preserve_order_and_text(spark, sample_dir):
    conversations = group_rows(
        read_table_rows(sample_dir, "conversations"), "conv_id", "turn"
    )
    results = collect_rows(chat_transcripts(spark, sample_dir))
    assert sorted(row["conv_id"] for row in results) == sorted(conversations)
    for row in results:
        expected = {
            (message["turn"], f"{message['role']}: {message['text']}")
            for message in conversations[row["conv_id"]]
        }
        assert row["turns"] == sorted(turn for turn, _ in expected)
        assert all(paragraph in row["text"] for _, paragraph in expected)


def test_query_plans_have_no_python_udfs_or_cross_joins(spark, sample_dir, monkeypatch):
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(get_query_plan(df)) or original_checkpoint(df),
    )
    plans.append(get_query_plan(chat_transcripts(spark, sample_dir)))
    assert len(plans) > 3 and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans)
    )

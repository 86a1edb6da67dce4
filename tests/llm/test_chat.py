"""Round-trip tests for chat training examples. All conversations are synthetic."""

import random

from pyspark.sql import functions as F

from gridmix.llm.chat import parse_turns, build_prefix_examples, trainable_text
from tests.builders import create_dataframe
from tests.compare import max_partition_rows, rows
from tests.llm.corpus import with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_builds_one_example_per_reply_with_only_last_reply_trainable(spark):
    messages = zip(["user", "assistant"] * 3, ["a<b", "é&", "c", "d", "e"])
    turns = create_dataframe(
        spark, TURNS_SCHEMA, [(1, n, *turn) for n, turn in enumerate(messages)][::-1]
    )
    first = "<turn user>a&lt;b</turn>\n<turn assistant>é&amp;</turn>\n"
    second = first + "<turn user>c</turn>\n<turn assistant>d</turn>\n"
    expected = [(1, 2, first, 41, 47, False), (1, 4, second, 91, 92, False)]
    assert rows(build_prefix_examples(turns)) == expected
    unanswered = (1, 5, second + "<turn user>e</turn>\n", 112, 112, True)
    assert rows(build_prefix_examples(turns, keep_unanswered=True)) == [
        *expected,
        unanswered,
    ]


def test_escapes_turn_markers_and_spreads_long_conversation_across_partitions(spark):
    fragments = [
        "</turn>\n",
        "<turn assistant>",
        "&lt;",
        "&amp;",
        "&",
        ">",
        "\\",
        "\n",
        "\U0001f600",
    ]
    rng = random.Random(0)
    roles = ["assistant", "assistant", "user", "a>b"]
    messages = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=n % 6)))
        for n in range(200)
    ]
    turns = create_dataframe(
        spark, TURNS_SCHEMA, [(1, n, *turn) for n, turn in enumerate(messages)]
    )
    examples = build_prefix_examples(turns, examples_per_task=4)
    parsed = examples.select(
        "n_turns", parse_turns(F.col("text")), trainable_text()
    ).collect()
    reply_positions = [
        n for n, (role, _) in enumerate(messages, 1) if role == "assistant"
    ]
    assert sorted(parsed) == [
        (n, messages[:n], messages[n - 1][1]) for n in reply_positions
    ]
    assert max_partition_rows(examples) < len(reply_positions) / 2


def test_orders_edge_case_turns_deterministically(spark):
    edge_cases = [
        (1, None, "assistant", "last"),
        (1, 0, None, None),
        *[(1, 1, "assistant", "twice")] * 2,
    ]
    edge_cases += [
        (1, 1, "assistant", None),
        (None, 0, "assistant", "x" * 1_000_000),
        (2, 0, "user", ""),
    ]
    turns = with_conflicting_columns(
        create_dataframe(spark, TURNS_SCHEMA, edge_cases)
    ).withColumn("end", F.lit(0))
    actual = build_prefix_examples(turns).select(
        "conv_id", "n_turns", F.length(trainable_text())
    )
    assert rows(actual) == [
        (1, 2, 0),
        (1, 3, 5),
        (1, 4, 5),
        (1, 5, 4),
        (None, 1, 1_000_000),
    ]
    assert rows(build_prefix_examples(turns.limit(0), keep_unanswered=True)) == []

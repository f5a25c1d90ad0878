"""Tests for conversation repair. All chat turns are synthetic."""

import math
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from itemlake.llm.auction import Arc, compute_prices, trace_shortest_path
from itemlake.llm.conversation_repair import (
    plan_repairs,
    build_repair_reports,
    get_repaired_turns,
)
from itemlake.llm.turn_lattice import EditCosts
from itemlake.scratch import materialize
from tests.llm.conversations import brute_force_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)

LOW_INSERT_COSTS = EditCosts(rerole=3, delete=4, insert=1, truncated=2)


def make_turns_df(spark, rows):
    types = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    return table(
        spark,
        **{
            name: pa.array([row[i] for row in rows], types[name])
            for i, name in enumerate(types)
        },
    )


def random_conversation(rng, length):
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "agent",
        "tool",
        "User",
        "",
        None,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "Again.",
        "Done!\v\n",
        "Why? ",
        *(f"Line {i}." for i in range(4 * length)),
    ]
    return [
        tuple(map(rng.choice, ([None, *range(length + 2)], roles, texts)))
        for _ in range(length)
    ]


@given(
    st.lists(
        st.lists(st.none() | st.integers(0, 3), min_size=9, max_size=9), max_size=30
    )
)
def test_auction_finds_lexicographically_first_shortest_path(cost_matrices):
    layers = [
        [
            [
                Arc("abc"[head], cost, head)
                for head, cost in enumerate(costs[i : i + 3])
                if cost is not None
            ]
            for i in (0, 3, 6)
        ]
        for costs in cost_matrices
    ]
    best = [(cost, "") for cost in (1, 0, math.inf)]
    prices = compute_prices(layers, [cost for cost, _ in best], [0])
    for layer in reversed(layers):
        candidates = (
            [
                (cost + best[head][0], label + best[head][1])
                for label, cost, head in arcs
            ]
            for arcs in layer
        )
        best = [min(paths, default=(math.inf, "")) for paths in candidates]
    assert prices[0][0] == best[0][0]
    assert (
        best[0][0] == math.inf
        or "".join(arc.label for arc in trace_shortest_path(layers, prices, 0))
        == best[0][1]
    )
    for i, node in product(range(len(layers)), range(3)):
        assert all(
            prices[i][node] <= cost + prices[i + 1][head]
            for _, cost, head in layers[i][node]
        )


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (1, "user", "Hello?"),
        (2, "user", "Good day."),
        (5, "user", " \n"),
        (6, "user", "And what about"),
    ]
    edits_df = materialize(
        plan_repairs(make_turns_df(spark, [(7, *row) for row in turns]))
    )
    assert to_sorted_tuples(build_repair_reports(edits_df).drop("repaired_sha256")) == [
        (7, 2, 1, 1, 1, 4, 7, "KKDRDD")
    ]
    assert to_sorted_tuples(get_repaired_turns(edits_df)) == [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", "Hello?"),
        (7, 2, "assistant", "Good day."),
    ]


@pytest.mark.parametrize(
    "costs", [EditCosts(), LOW_INSERT_COSTS, EditCosts(1, 1, 1, 0)]
)
@pytest.mark.parametrize("part_turns", [5, 4096])
def test_repairs_match_brute_force_for_any_chunk_size(spark, costs, part_turns):
    rng = Random(part_turns)
    lengths = {None: 6, -1: 60, -2: 45} | {
        conv_id: rng.randint(1, 14) for conv_id in range(300)
    }
    conversations = {
        conv_id: random_conversation(rng, length) for conv_id, length in lengths.items()
    }
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    rng.shuffle(rows)
    edits_df = materialize(plan_repairs(make_turns_df(spark, rows), costs, part_turns))
    expected = {
        conv_id: brute_force_report(turns, costs)
        for conv_id, turns in conversations.items()
    }
    assert {
        row[0]: row[1:] for row in build_repair_reports(edits_df).collect()
    } == expected
    turn_keys = [
        (conv_id, i)
        for conv_id, report in expected.items()
        for i in range(len(report[6].replace("D", "")))
    ]
    assert to_sorted_tuples(
        get_repaired_turns(edits_df).select("conv_id", "turn")
    ) == to_sorted_tuples(turn_keys)
    assert costs != LOW_INSERT_COSTS or any(
        "I" in report[6] for report in expected.values()
    )


def test_skewed_conversation_is_repaired_across_tasks(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    turns_df = spark.range(30_000).selectExpr(
        "if(id < 10000, -1, id DIV 4) AS conv_id",
        "id AS turn",
        "'user' AS role",
        "id || '.' AS text",
    )
    edits_df = materialize(
        plan_repairs(turns_df, part_turns=200).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert (
        max(row["count"] for row in edits_df.groupBy("task").count().collect()) < 4500
    )
    assert (
        build_repair_reports(edits_df.filter("conv_id = -1")).first().audit
        == "KR" * 5000
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = random_text(1, 200_000) + "."
    turns_df = make_turns_df(
        spark,
        [
            (1, -(2**63), "user", long_text),
            (1, 2**63 - 1, "user", "Yes."),
            (2, None, None, None),
        ],
    )
    edits_df = plan_repairs(
        with_conflicting_columns(turns_df).selectExpr(
            "*", "1 AS part", "2 AS fault", "3 AS edit"
        )
    )
    assert to_sorted_tuples(get_repaired_turns(edits_df)) == [
        (1, 0, "user", long_text),
        (1, 1, "assistant", "Yes."),
    ]
    assert to_sorted_tuples(
        build_repair_reports(edits_df).select("gaps", "blank", "audit")
    ) == [(0, 1, "D"), (2**63 - 1, 0, "KR")]
    assert (
        to_sorted_tuples(build_repair_reports(plan_repairs(make_turns_df(spark, []))))
        == []
    )

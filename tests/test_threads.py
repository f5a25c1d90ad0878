"""Tests for thread operators on graphs that break naive algorithms: long chains, long cycles and high fan-out."""

from random import Random

import pytest
from pyspark.sql import functions as F

from itemlake.operators import forest, threads
from tests import odd_dataset


@pytest.fixture(scope="module")
def awkward_forest(tmp_path_factory):
    rng = Random(2)
    parents = {item_id: item_id - 1 or None for item_id in range(1, 66)}
    parents |= {100 + offset: 100 + (offset + 1) % 37 for offset in range(37)}
    parents |= {item_id: item_id - 1 for item_id in range(137, 210)}
    parents |= {300: 300, 301: 302, 302: 301, 303: 9999}
    parents |= {item_id: rng.choice([*parents, 20, 110]) for item_id in range(400, 700)}
    item_rows = [
        {
            "id": item_id,
            "parent": parent_id,
            "type": "story",
            "dead": item_id % 3 == 0,
            "kids": rng.sample(range(700), 200),
        }
        for item_id, parent_id in parents.items()
    ]
    watched_rows = [
        {"item_id": item_id}
        for item_id in (*range(1, 66, 7), 100, 101, 120, 150, 300, 302, 303)
    ]
    return odd_dataset.write(
        tmp_path_factory.mktemp("forest"),
        {"forum_items": item_rows, "watched_ids": watched_rows},
    )


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    materialize_calls = []
    original_materialize = forest.materialize_measured
    monkeypatch.setattr(
        forest,
        "materialize_measured",
        lambda df, **metrics: materialize_calls.append(1)
        or original_materialize(df, **metrics),
    )
    chain_df = spark.range(16_000).selectExpr(
        "id", "nullif(id - 1, -1) AS parent", "false AS dead", "false AS deleted"
    )

    assert (
        threads.thread_roots(chain_df).filter("root_id = 0 AND depth = id").count()
        == 16_000
    )
    descendant_counts_df = threads.recount_descendants(
        chain_df.withColumn("descendants", F.lit(0))
    )
    assert descendant_counts_df.filter("n_below = 15999 - id").count() == 16_000
    assert len(materialize_calls) <= 16

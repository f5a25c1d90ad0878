"""Compare sliced running aggregates and histogram medians with plain window functions and `statistics.median`."""

from random import Random
from statistics import median

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from itemlake.operators import ordering
from itemlake.schemas import ID_RANGE_SCHEMA, LONG, TEXT, schema
from tests.builders import make_df, values

few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)
boundary_ids = st.builds(
    int.__add__, st.sampled_from([-(2**40), 0, 2**18, 2**62]), st.integers(-20, 20)
)


@pytest.fixture
def many_slices(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def make_ids_df(spark, ids):
    return make_df(spark, schema(id=LONG), [{"id": item_id} for item_id in ids])


def make_ranges_df(spark, ranges):
    return make_df(
        spark,
        ID_RANGE_SCHEMA,
        [{"start_id": start, "end_id": end} for start, end in ranges],
    )


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_match_window_when_skewed_group_is_split(
    spark, many_slices, descending
):
    rng = Random(5)
    rows = [
        {
            "group": rng.choice(["hot"] * 4 + ["cold", None]),
            "step": step,
            "x": rng.choice([None, *range(-9, 9)]),
        }
        for step in range(600)
    ]
    df = make_df(spark, schema(group=TEXT, step=LONG, x=LONG), rows)
    sliced_df = ordering.slice_by_sample(df, "group", "step")
    assert max(values(sliced_df.groupBy("slice").count(), "count")) < 150

    x = F.col("x")
    actual_df = ordering.with_running_aggregates(
        sliced_df,
        ["group"],
        ["step"],
        {"a": (F.sum, x), "b": (F.min, x)},
        {"c": (F.sum, x)},
        descending,
    )
    group_window = Window.partitionBy("group")
    preceding_window = group_window.orderBy(
        F.desc("step") if descending else "step"
    ).rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        F.sum(x).over(preceding_window),
        F.min(x).over(preceding_window),
        F.sum(x).over(group_window),
    )
    assert values(actual_df.drop("slice")) == values(expected_df)


@few_examples
@given(
    counts=st.dictionaries(
        st.sampled_from([-(2**30), -1, 0, 3, 2**18, 2**40]),
        st.integers(1, 3),
        min_size=1,
    )
)
def test_histogram_median_is_exact(spark, counts):
    histogram_df = make_df(
        spark, schema(x=LONG, n=LONG), [{"x": x, "n": n} for x, n in counts.items()]
    )
    actual_median = (
        ordering.cumulative_counts(histogram_df, [], "x")
        .agg(ordering.histogram_median("x"))
        .first()[0]
    )
    assert actual_median == median(x for x, n in counts.items() for _ in range(n))

"""Running aggregates, ranks and medians over groups of any size.

A window function processes each group in a single task. These operators split the ordered rows into *slices*
instead: windows run within each slice, and a single row of partial aggregates summarizes the other slices.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemlake.scratch import materialize

SLICE = "slice"

# A slice holds up to 2**15 rows of a group, so even a group of 100 billion rows has only three million slices.
SLICE_BITS = 15

# An aggregate function that can merge its own partial results (sum, min or max), and its input expression.
Aggregate = tuple[Callable[[str], Column], Column]


def slice_by_value(df: DataFrame, value_col: str) -> DataFrame:
    """Assign slices by bucketing an integer column whose values are unique within each group."""
    return df.withColumn(SLICE, F.shiftright(value_col, SLICE_BITS))


def slice_by_sample(df: DataFrame, *order_cols: str) -> DataFrame:
    """Assign slices for any data distribution. ``order_cols`` must start with the group columns and have no ties.

    Range partitioning samples its boundaries, so the result is materialized to keep them stable across reads.
    """
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    return materialize(
        ordered.withColumn(
            SLICE, F.shiftright(F.monotonically_increasing_id(), SLICE_BITS)
        )
    )


def with_running_aggregates(
    sliced: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    running_aggs: Mapping[str, Aggregate],
    group_aggs: Mapping[str, Aggregate] | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add ``running_aggs`` over the preceding rows in each group (null if none) and ``group_aggs`` over the whole group.

    ``sliced`` must come from :func:`slice_by_value` or :func:`slice_by_sample`. The output columns must not exist yet.
    """
    group_aggs = group_aggs or {}
    aggregates = {**running_aggs, **group_aggs}
    direction = F.desc if descending else F.asc
    agg_inputs = sliced.withColumns(
        {name: value for name, (_, value) in aggregates.items()}
    )

    group_window = Window.partitionBy(*group_cols)
    prior_slices_window = group_window.orderBy(direction(SLICE)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_rows = (
        agg_inputs.groupBy(*group_cols, SLICE)
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()))
        .select(
            *group_cols,
            SLICE,
            F.lit(True).alias("is_carried"),
            *(
                agg_fn(name).over(prior_slices_window).alias(name)
                for name, (agg_fn, _) in running_aggs.items()
            ),
            *(
                agg_fn(name).over(group_window).alias(name)
                for name, (agg_fn, _) in group_aggs.items()
            ),
        )
        .dropna(how="all", subset=list(aggregates))
    )

    prior_rows_window = (
        Window.partitionBy(*group_cols, SLICE)
        .orderBy(F.asc_nulls_last("is_carried"), *map(direction, order_cols))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        agg_inputs.drop(*group_aggs)
        .unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_fn(name).over(prior_rows_window)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
        .filter(F.col("is_carried").isNull())
        .drop("is_carried")
    )


def cumulative_counts(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``n_below``, ``n_above`` and ``n_total`` to a histogram with one count ``n`` per group and integer value."""
    count_agg = (F.sum, F.col("n"))
    counts = with_running_aggregates(
        slice_by_value(histogram, value_col),
        group_cols,
        [value_col],
        {"n_below": count_agg},
        {"n_total": count_agg},
    )
    return (
        counts.drop(SLICE)
        .fillna(0, ["n_below"])
        .withColumn("n_above", F.col("n_total") - F.col("n_below") - F.col("n"))
    )


def histogram_median(value_col: str) -> Column:
    """Return an exact median aggregate over :func:`cumulative_counts`, averaging the middle values for even counts."""
    is_middle_value = 2 * F.greatest("n_below", "n_above") <= F.col("n_total")
    return F.avg(F.when(is_middle_value, F.col(value_col)))


def with_rank(df: DataFrame, value_col: str) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows with a higher value in the integer column ``value_col``."""
    df = materialize(df)
    histogram = df.groupBy(value_col).agg(F.count("*").alias("n"))
    ranks = cumulative_counts(histogram, [], value_col).select(
        value_col, (F.col("n_above") + 1).alias("rank")
    )
    return df.join(ranks, value_col)


def top_k(
    df: DataFrame, k: int, order_cols: Sequence[Column], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows per group, or globally if ``group_cols`` is empty, with a 1-based ``rank``.

    In both cases, Spark keeps only ``k`` rows per group in each task before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    if not group_cols:
        return df.orderBy(*order_cols).limit(k).withColumn("rank", row_number)
    return df.withColumn("rank", row_number).filter(F.col("rank") <= k)

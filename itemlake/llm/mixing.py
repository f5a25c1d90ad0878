"""Mix sources to target weights, as shards of fixed-length blocks of words.

Each source's documents are concatenated in pseudorandom order and split into blocks. Every output shard samples how
many of its slots each source fills. A source's slots, numbered across all shards, are mapped to its blocks by a
different pseudorandom permutation in each epoch, and the blocks are joined on that index. Words are therefore sampled
without replacement within an epoch, and each source contributes exactly its target, rounded to a whole word.

Words are runs of anything but ASCII whitespace. Null text contributes no words. A null source is treated as its own
source. Duplicate rows and rows with null ids are treated as separate documents and shuffled like any others. Empty
input produces empty output. The result depends on the seed, but not on partitioning or retries.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemlake.llm.arrays import mix64
from itemlake.llm.corpus import group_count, explode_copies
from itemlake.llm.texts import NON_SPACE
from itemlake.scratch import materialize, materialize_measured

SHARDS_PER_TASK = 64
SHARDS_PER_PARTITION = 2048
FEISTEL_STEPS = 4


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan. It references words by offset, so building it does not shuffle any text.

    ``sources`` has ``source``, ``source_size`` and ``target``. ``layout`` has each document's ``offset`` in its source;
    duplicate rows share an ``identity`` and are numbered by ``copy``.
    ``pieces`` has one row per document segment in a slot: ``shard``, ``slot``, ``position`` in the block,
    ``doc_id``, ``source``, ``first_word`` and ``n_words``.
    """

    docs: DataFrame
    seed: int
    sources: DataFrame
    layout: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and words ``taken`` per document."""
        join_keys = ["identity", "copy"]
        word_counts = self.pieces.groupBy(join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        return self.layout.join(word_counts, join_keys, "left").select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )

    def texts(self) -> DataFrame:
        """Return the segments with their ``text``. Sort by shard, slot and position to get the training stream."""
        columns = [
            "shard",
            "slot",
            "position",
            "doc_id",
            "source",
            "first_word",
            "n_words",
        ]
        doc_segments = self.pieces.groupBy("identity", "bundle", "copy").agg(
            F.collect_list(F.struct(*columns)).alias("pieces")
        )
        words = F.regexp_extract_all("text", F.lit(NON_SPACE + r"\s*"), 0)
        segment_words = F.slice(
            "words", (F.col("first_word") + 1).cast("int"), F.col("n_words").cast("int")
        )
        return (
            self._with_text(doc_segments)
            .select(words.alias("words"), "pieces")
            .select("words", F.inline("pieces"))
            .select(*columns, F.array_join(segment_words, "").alias("text"))
        )

    def _with_text(self, doc_segments: DataFrame) -> DataFrame:
        """Join in the text. Bundle 0 uses the only full-corpus shuffle; text is replicated for additional bundles."""
        docs = self.docs.select(_row_key(self.seed), F.col("text").cast("string"))
        first = docs.dropDuplicates(["identity"]).join(
            doc_segments.filter("bundle = 0"), "identity"
        )
        bundles = materialize(
            self.layout.filter("bundle > 0").select("identity", "bundle").distinct()
        )
        replicas = (
            docs.join(bundles, "identity", "left_semi")
            .dropDuplicates(["identity"])
            .join(bundles, "identity")
        )
        return first.unionByName(
            replicas.hint("merge").join(
                doc_segments.filter("bundle > 0"), ["identity", "bundle"]
            )
        )


def cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weights`` round-robin in code point order, nulls last."""
    index = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(
        weights
    )
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.lit([float(weight) for weight in weights])[index])
    )


def source_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` word count to a DataFrame with one row of ``source_size`` and ``weight`` per source.

    A total of ``budget`` times the combined source size is allocated by weight. Each target is capped at
    ``max_epochs`` times its source size, and the excess is redistributed to the other sources.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    cap_window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last())
    prior_caps = (
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    prior_weight = (
        F.sum(weight).over(cap_window.rowsBetween(Window.unboundedPreceding, 0))
        - weight
    )
    all_rows = Window.partitionBy()
    # Water-filling: words per unit of weight if all preceding sources are capped. The maximum is the actual level.
    level = F.try_divide(
        F.sum("source_size").over(all_rows) * budget - prior_caps,
        F.sum(weight).over(all_rows) - prior_weight,
    )
    levels = sources.withColumn("level", F.when(weight > 0, level).otherwise(0.0))
    return levels.withColumn(
        "target", F.least(cap, weight * F.max("level").over(all_rows))
    ).drop("level")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_epochs: float = 2,
    block_words: int = 512,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Build a mixing plan for ``docs``, which need a ``source`` column, from a table of ``source`` and ``weight``.

    Sources without a positive weight contribute nothing; multiple weights for one source are summed. Only a source's
    last block, and the block in which it reaches its target, can be shorter than ``block_words``.
    """
    n_words = F.coalesce(
        F.regexp_count(F.col("text").cast("string"), F.lit(NON_SPACE)), F.lit(0)
    ).cast("long")
    keyed_docs = docs.select(
        "doc_id", _source_key(), _row_key(seed), n_words.alias("size")
    )
    numbered_docs = explode_copies(
        keyed_docs.groupBy(*keyed_docs.columns).count(), "identity"
    )
    doc_sizes, doc_metrics = materialize_measured(numbered_docs, n_docs=F.count("*"))
    weighted_sources = (
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.groupBy(_source_key()).agg(F.sum("weight").alias("weight")),
            "source_key",
            "left",
        )
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
        .withColumn("source", F.col("source_key.source"))
        .withColumn(
            "source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
        )
    )
    sources, source_metrics = materialize_measured(
        _with_slot_counts(
            source_targets(weighted_sources, budget, max_epochs), block_words
        ),
        n_slots=F.sum("n_slots"),
    )
    layout = materialize(_assign_offsets(doc_sizes, sources, doc_metrics.n_docs))
    slots = _sample_slots(
        sources, math.ceil((source_metrics.n_slots or 1) / shard_blocks), seed
    )
    segments = _join_blocks(
        layout, _choose_blocks(slots, block_words, seed), block_words
    )
    return MixPlan(
        docs, seed, sources.select("source", "source_size", "target"), layout, segments
    )


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map ``index`` through the permutation of ``range(size)`` selected by ``key``. Out-of-range indexes are unchanged.

    Uses a Feistel network over the next power of four, with cycle walking until the value falls in range.
    """
    index, size, key = (values.astype(np.uint64) for values in (index, size, key))
    half_bits = ((np.frexp(size)[1] + 1) // 2).astype(np.uint64)
    pending = np.flatnonzero(index < size)
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = index[pending] >> bits
        right = index[pending] & mask
        for step in range(FEISTEL_STEPS):
            left, right = (
                right,
                left ^ mix64(right + mix64(key[pending] + np.uint64(step))) & mask,
            )
        index[pending] = left << bits | right
        pending = pending[index[pending] >= size[pending]]
    return index.astype(np.int64)


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("source_key")


def _row_key(seed: int) -> Column:
    """Build a key from the id and a seeded row ``digest``, to identify rows without carrying their text."""
    digest = F.xxhash64(F.lit(seed), "doc_id", "source", "text")
    return F.struct(
        digest.alias("digest"), F.col("doc_id").cast("long").alias("doc_id")
    ).alias("identity")


def _with_slot_counts(sources: DataFrame, block_words: int) -> DataFrame:
    full_epochs = "(quota DIV greatest(source_size, 1))"
    remainder = "(quota % greatest(source_size, 1))"
    return sources.withColumns(
        {
            "quota": F.round("target").cast("long"),
            "n_blocks": F.ceil(F.col("source_size") / block_words),
        }
    ).withColumn(
        "n_slots",
        F.expr(f"{full_epochs} * n_blocks + ceil({remainder} / {block_words})"),
    )


def _assign_offsets(doc_sizes: DataFrame, sources: DataFrame, n_docs: int) -> DataFrame:
    """Add each document's ``offset`` in its source, using prefix sums within and across hash buckets (``lane``).

    There are about sqrt(n_docs) buckets, so no window partition holds many more rows than that, even with source skew.
    """

    def exclusive_prefix_sum(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    row_hash = F.xxhash64("identity", "copy")
    docs = doc_sizes.withColumn(
        "lane", F.shiftright(row_hash, 63 - n_docs.bit_length() // 2)
    )
    buckets = (
        docs.groupBy("source_key", "lane")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "lane_offset",
            exclusive_prefix_sum(Window.partitionBy("source_key").orderBy("lane")),
        )
        .join(sources, "source_key")
        .select(
            "source_key",
            "lane",
            "lane_offset",
            "source",
            "source_no",
            "source_size",
            "target",
        )
    )
    local_offset = exclusive_prefix_sum(
        Window.partitionBy("source_key", "lane").orderBy(row_hash, "identity", "copy")
    )
    layout = docs.join(buckets, ["source_key", "lane"]).withColumn(
        "offset", F.col("lane_offset") + local_offset
    )
    return layout.drop("source_key", "lane", "lane_offset")


def _sample_slots(sources: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Return one row per output slot with its ``shard``, its source and its sample index in that source (``draw``).

    Each task samples for a contiguous range of shards. A source's slots are spaced evenly over the tasks from a
    pseudorandom ``phase``, so small sources are also spread out and a task only receives sources it has slots for.
    """
    n_tasks = math.ceil(n_shards / SHARDS_PER_TASK)

    def allocate_slots(rows: pa.Table) -> pa.Table:
        """Distribute this task's share of each source's slots across its shards."""
        rows, task = rows.sort_by("source_no"), rows["task"][0].as_py()
        n_slots = rows["n_slots"].to_numpy()
        phase = rows["phase"].to_numpy()
        next_draw, end_draw = (
            (n_slots * bound + phase) // n_tasks for bound in (task, task + 1)
        )
        shards = range(n_shards * task // n_tasks, n_shards * (task + 1) // n_tasks)
        tables = []
        for shard in shards:
            shard_size = (end_draw - next_draw).sum() // (shards.stop - shard)
            counts = _capped_multinomial(
                np.random.default_rng([seed, shard]), shard_size, end_draw - next_draw
            )
            table = rows.append_column(
                "shard", pa.repeat(shard, len(rows))
            ).append_column("first_draw", [next_draw])
            tables.append(table.append_column("n_draws", [counts]).filter(counts > 0))
            next_draw = next_draw + counts
        return pa.concat_tables(tables)

    n_shares = f"least(n_slots, {n_tasks})"
    task_shares = (
        sources.filter("n_slots > 0")
        .select("source_no", "source_size", "quota", "n_blocks", "n_slots")
        .withColumn(
            "phase", F.pmod(F.xxhash64(F.lit(seed), "source_no"), F.lit(n_tasks))
        )
        .withColumn("share", F.expr(f"explode(sequence(1, {n_shares}))"))
        .withColumn("task", F.expr(f"(share * {n_tasks} - phase - 1) DIV {n_shares}"))
    )
    counts = task_shares.groupBy("task").applyInArrow(
        allocate_slots,
        f"{task_shares.schema.toDDL()}, shard long, first_draw long, n_draws long",
    )
    draws = F.explode(
        F.sequence("first_draw", F.col("first_draw") + F.col("n_draws") - 1)
    )
    slot_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), "source_no", "draw"), "source_no", "draw"
    )
    repartitioned = counts.repartition(
        group_count(counts.sparkSession, n_shards, SHARDS_PER_PARTITION), "shard"
    )
    return repartitioned.withColumn("draw", draws).withColumn(
        "slot", F.row_number().over(slot_window) - 1
    )


def _capped_multinomial(
    rng: np.random.Generator, size: int, quotas: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts in proportion to each source's remaining quota, resampling any excess."""
    counts = np.zeros_like(quotas)
    while shortfall := size - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(shortfall, remaining / remaining.sum()), remaining
        )
    return counts


def _choose_blocks(slots: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Assign each slot a ``block`` and the ``length`` to read from it. A partial block comes last in every epoch."""

    @F.arrow_udf("long")
    def permute_udf(index: pa.Array, size: pa.Array, key: pa.Array) -> pa.Array:
        return pa.array(permute(index.to_numpy(), size.to_numpy(), key.to_numpy()))

    epoch = F.expr("draw DIV n_blocks")
    index = F.expr("draw % n_blocks")
    block = permute_udf(
        index,
        F.expr(f"source_size DIV {block_words}"),
        F.xxhash64(F.lit(seed), "source_no", epoch),
    )
    length = F.least(
        F.lit(block_words),
        F.col("quota") - epoch * F.col("source_size") - index * block_words,
    )
    return slots.select(
        "shard", "slot", "source_no", block.alias("block"), length.alias("length")
    )


def _join_blocks(layout: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    blocks = F.explode(
        F.expr(
            f"sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words})"
        )
    )
    block_start = F.col("block") * block_words
    offset = F.col("offset")
    start = F.greatest(offset, block_start)
    end = F.least(offset + F.col("size"), block_start + F.col("length"))
    return (
        layout.filter("size > 0")
        .withColumn("block", blocks)
        # Force a sort-merge join: Spark estimates the size of slots from the sources table and would broadcast it.
        .join(slots.hint("merge"), ["source_no", "block"])
        .withColumns(
            {
                "position": start - block_start,
                "first_word": start - offset,
                "n_words": end - start,
            }
        )
        .filter("n_words > 0")
    )

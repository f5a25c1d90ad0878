"""Score text quality using logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Training follows McMahan et al. (2013). Each task trains on its own partition of the examples, and Spark averages the
weights. Scores come from the sparse dot product of a text's n-grams with the weights; the text is the only input.

Tokens are lower-cased runs of letters and digits, and runs of punctuation. Null text is treated as empty and scored on
the intercept alone. Rows are scored independently, so duplicate rows and null ids are preserved. Without labels, every
score is 0.5. Empty input produces empty output.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemlake.llm import arrays
from itemlake.llm.boosted_trees import sigmoid
from itemlake.llm.corpus import MAX_EXAMPLES, sample_labelled_docs
from itemlake.llm.texts import (
    ALPHANUMERIC,
    NON_SPACE,
    Words,
    byte_class,
    hash_words,
    map_text_slices,
    text_slices,
)

PART_BYTES = 8 * 2**20
INTERCEPT, ECHO = 0, 1


@dataclass(frozen=True)
class HashedNgrams:
    """Hashing vectorizer with ``2 ** bits`` buckets. N-gram values are sqrt(relative frequency), for unit L2 norm."""

    max_n: int = 2
    bits: int = 20

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse vectors in CSR format: row offsets, buckets and values. Each row starts with the intercept."""
        tokens, row_ids = _hash_tokens(texts)
        entries = [np.arange(len(texts)) << self.bits | INTERCEPT]
        ngrams = tokens
        for n in range(1, self.max_n + 1):
            buckets = np.maximum(
                arrays.mix64(ngrams) >> np.uint64(64 - self.bits), ECHO + 1
            ).astype(np.int64)
            if n == 2:
                # Consecutive repeats of a token or bigram share a bucket, so repetition is detected in unseen words.
                buckets[tokens[1:] == tokens[:-1]] = ECHO
                buckets[2:][ngrams[2:] == ngrams[:-2]] = ECHO
            start_rows = row_ids[: len(ngrams)]
            end_rows = row_ids[n - 1 :]
            entries.append((start_rows << self.bits | buckets)[start_rows == end_rows])
            ngrams = ngrams[:-1] * arrays.ODD_MULTIPLIER + tokens[n:]
        entries = np.sort(np.concatenate(entries))
        runs = arrays.run_bounds(entries)
        (rows, buckets), counts = np.divmod(
            entries[runs[:-1]], 1 << self.bits
        ), np.diff(runs)
        ngram_totals = np.maximum(np.bincount(rows, counts) - 1, 1)
        values = np.where(buckets == INTERCEPT, 1, np.sqrt(counts / ngram_totals[rows]))
        return arrays.run_bounds(rows), buckets, values


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal with L1 and L2 penalties and per-coordinate rates ``alpha / (beta + sqrt(sum(gradient ** 2)))``."""

    # The learning rate is high because each unit-norm vector is spread over hundreds of n-grams.
    alpha: float = 50.0
    beta: float = 2.0
    l1: float = 0.2
    l2: float = 0.001
    epochs: int = 5

    def run(
        self, examples: list[tuple[np.ndarray, np.ndarray, float]], n_buckets: int
    ) -> np.ndarray:
        """Train on (buckets, values, label) examples, with one update per example per epoch, and return the weights."""
        z, sum_sq = np.zeros((2, n_buckets))
        for _ in range(self.epochs):
            for buckets, values, label in examples:
                old_z, old_sum_sq = z[buckets], sum_sq[buckets]
                old_grad_norms = np.sqrt(old_sum_sq)
                weights = self._weights(old_z, old_grad_norms)
                gradient = (sigmoid(weights @ values) - label) * values
                sum_sq[buckets] = new_sum_sq = old_sum_sq + gradient * gradient
                z[buckets] = (
                    old_z
                    + gradient
                    - (np.sqrt(new_sum_sq) - old_grad_norms) / self.alpha * weights
                )
        return self._weights(z, np.sqrt(sum_sq))

    def _weights(self, z: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + grad_norms) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityClassifier:
    ngrams: HashedNgrams
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        offsets, buckets, values = self.ngrams.vectors(texts)
        return pa.array(
            sigmoid(np.add.reduceat(self.weights[buckets] * values, offsets[:-1]))
        )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    ngrams: HashedNgrams = HashedNgrams(),
    optimizer: Ftrl = Ftrl(),
    part_bytes: int = PART_BYTES,
) -> QualityClassifier:
    """Fit ``labels.quality`` on at most ``max_examples`` labelled documents, about ``part_bytes`` of text per task.

    Examples are deduplicated, then partitioned and sorted by a hash of the text, so training is deterministic. Only
    the aggregated weights, at most one per bucket, are collected to the driver.
    """

    def train_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by([("lot", "ascending"), ("label", "ascending")])
        texts = table["text"].combine_chunks()
        examples = []
        for rows in text_slices(texts):
            offsets, buckets, values = ngrams.vectors(texts[rows])
            splits = offsets[1:-1]
            examples += zip(
                np.split(buckets, splits),
                np.split(values, splits),
                table["label"][rows].to_pylist(),
            )
        weights = optimizer.run(examples, 1 << ngrams.bits)
        active = np.union1d(np.flatnonzero(weights), INTERCEPT)
        return pa.table(
            {
                "bucket": active,
                "weight": weights[active] * len(table),
                "n": np.full(len(active), len(table)),
            }
        )

    sample = sample_labelled_docs(docs, labels, max_examples)
    n_partitions = math.ceil(
        (sample.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / part_bytes
    )
    sums = (
        sample.distinct()
        .withColumn("lot", F.xxhash64("text"))
        .groupBy(F.pmod("lot", F.lit(n_partitions)))
        .applyInArrow(train_partition, "bucket long, weight double, n long")
        .groupBy("bucket")
        # Sum as decimals so the result does not depend on aggregation order.
        .agg(
            F.expr("double(sum(CAST(weight AS decimal(24, 9)))) AS weight"),
            F.sum("n").alias("n"),
        )
        .toArrow()
    )
    # Every partition emits the intercept, so the maximum count is the total number of examples.
    weights = np.zeros(1 << ngrams.bits, np.float32)
    weights[sums["bucket"].to_numpy()] = sums["weight"].to_numpy() / sums[
        "n"
    ].to_numpy().max(initial=1)
    return QualityClassifier(ngrams, weights)


def score_quality(docs: DataFrame, model: QualityClassifier) -> DataFrame:
    """Return ``doc_id`` and ``score``, the predicted probability that the document is labelled high quality."""
    return docs.select(
        "doc_id", map_text_slices(model.predict, "double").alias("score")
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's hash and the row index of its text."""
    words = Words(texts, ALPHANUMERIC, lower=True)
    char_classes = byte_class(NON_SPACE).view(np.uint8)[words.data] + words.in_word
    bounds = arrays.run_bounds(char_classes)
    is_token = char_classes[bounds[:-1]] > 0
    n_tokens = np.diff(np.searchsorted(bounds[:-1][is_token], words.text_starts))
    tokens = arrays.binary_array(words.data, bounds).filter(is_token)
    return hash_words(tokens), np.repeat(np.arange(len(texts)), n_tokens)

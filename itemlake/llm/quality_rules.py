"""Filter documents on text statistics: two fixed rules, then boosted trees that learn other thresholds from labels.

Words are runs of anything but ASCII whitespace. Null or empty text has no words and fails the fixed rules. Rows are
evaluated independently, so duplicate rows and null ids are preserved. Without labels, only the fixed rules reject
documents. Empty input produces empty output.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemlake.llm import arrays
from itemlake.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from itemlake.llm.corpus import MAX_EXAMPLES, sample_labelled_docs
from itemlake.llm.texts import NON_SPACE, Words, byte_class, map_text_slices

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_SCORE = 0.5
REPEAT_WINDOW = 8

# Statistics that count bytes in a character class. Each code point is counted by its leading byte.
BYTE_KINDS = {
    "word_chars": r"[^\x20\x09-\x0D\x80-\xBF]",
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"[A-Z]",
    "n_digits": r"[0-9]",
    "n_exclamations": r"[!?]",
}
STATISTICS = [
    "n_words",
    *BYTE_KINDS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_echoes",
]

# Model features as (numerator, denominator, monotonic constraint): 1 is increasing, -1 decreasing, 0 unconstrained.
FEATURES = (
    ("n_symbols", "n_words", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_echoes", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_distinct_words", "n_words", 1),
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> BoostedTrees:
    """Fit boosted trees to ``labels.quality`` on the statistics of at most ``max_examples`` labelled documents."""
    sample = sample_labelled_docs(docs, labels, max_examples)
    statistics = sample.select(
        map_text_slices(
            lambda texts: arrays.struct_array(**_compute_statistics(texts)),
            _statistics_schema(),
        ),
        "label",
    )
    examples = (
        statistics.toDF("of", "label")
        .orderBy(F.xxhash64("of", "label"))
        .limit(max_examples)
    )
    examples = examples.select("of.*", "label").toArrow()
    features = _build_features({name: examples[name].to_numpy() for name in STATISTICS})
    return fit_boosted_trees(
        features,
        examples["label"].to_numpy(),
        np.array([sign for *_, sign in FEATURES]),
    )


def evaluate_quality(
    docs: DataFrame, model: BoostedTrees, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, text statistics, the model ``score``, ``base_failed`` and ``kept`` for each document.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, ``n_repeat_words`` the words in repeated
    8-grams, and ``n_echoes`` the words equal to the preceding word. ``base_failed`` means fewer than 20 words, or
    over 30% of them in repeated 8-grams. Other documents are kept if they score at least ``min_score``.
    """
    return docs.select(
        "doc_id", _build_quality_column(model, min_score).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the documents that :func:`evaluate_quality` marks as ``kept``."""
    return docs.filter(_build_quality_column(model, min_score).kept)


def _statistics_schema(*extra_fields: str) -> str:
    return f"struct<{', '.join([*(f'{name}: long' for name in STATISTICS), *extra_fields])}>"


def _build_quality_column(model: BoostedTrees, min_score: float) -> Column:
    def evaluate(texts: pa.Array) -> pa.Array:
        statistics = _compute_statistics(texts)
        n_words = statistics["n_words"]
        score = model.predict(_build_features(statistics))
        failed = (n_words < MIN_WORDS) | (
            100 * statistics["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
        )
        return arrays.struct_array(
            **statistics,
            score=score,
            base_failed=failed,
            kept=~failed & (score >= min_score),
        )

    return map_text_slices(
        evaluate,
        _statistics_schema("score: double", "base_failed: boolean", "kept: boolean"),
    )


def _build_features(statistics: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            statistics[name] / np.maximum(statistics.get(denom, 1), 1)
            for name, denom, _ in FEATURES
        ]
    )


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts, NON_SPACE)

    def count_per_text(row_ids: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids, minlength=len(texts))

    histogram_bins = (
        np.repeat(256 * np.arange(len(texts)), np.diff(words.text_starts)) + words.data
    )
    histograms = np.bincount(histogram_bins, minlength=256 * len(texts)).reshape(
        -1, 256
    )

    line_bounds = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    first_word = np.searchsorted(words.starts, line_bounds)
    has_word = np.diff(first_word) > 0
    line_row_ids = words.owner[first_word[:-1][has_word]]
    line_codes = _factorize_within_groups(
        line_row_ids,
        arrays.factorize(arrays.binary_array(words.data, line_bounds))[has_word],
    )
    word_codes = _factorize_within_groups(words.owner, arrays.factorize(words.spaced()))
    return {
        "n_words": words.counts,
        **{
            name: histograms[:, byte_class(pattern)].sum(axis=1)
            for name, pattern in BYTE_KINDS.items()
        },
        "n_lines": count_per_text(line_row_ids),
        "n_dup_lines": count_per_text(line_row_ids[~_is_first_occurrence(line_codes)]),
        "n_repeat_words": count_per_text(
            words.owner[_in_repeated_window(words, word_codes)]
        ),
        "n_distinct_words": count_per_text(
            words.owner[_is_first_occurrence(word_codes)]
        ),
        "n_echoes": count_per_text(words.owner[1:][word_codes[1:] == word_codes[:-1]]),
    }


def _factorize_within_groups(groups: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Assign a dense integer code to each distinct (group, code) pair."""
    return arrays.factorize(groups << 32 | codes)


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _in_repeated_window(words: Words, word_codes: np.ndarray) -> np.ndarray:
    """Flag words in n-grams that repeat within a text. Extend n-grams one word at a time, pruning unique ones early."""
    starts = np.arange(len(word_codes))
    ngram_codes = word_codes
    for length in range(1, REPEAT_WINDOW + 1):
        is_repeated = (np.bincount(ngram_codes) > 1)[ngram_codes] & words.fits(
            starts, REPEAT_WINDOW
        )
        starts = starts[is_repeated]
        ngram_codes = ngram_codes[is_repeated]
        if length < REPEAT_WINDOW:
            ngram_codes = _factorize_within_groups(
                ngram_codes, word_codes[starts + length]
            )
    return arrays.coverage_mask(len(word_codes), starts, starts + REPEAT_WINDOW)

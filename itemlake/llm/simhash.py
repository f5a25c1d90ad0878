"""Near-duplicate document detection using SimHash fingerprints of word shingles.

Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle size forms a single shingle.
Null texts and texts with no words get fingerprint zero and are matched like any other. Rows with the same ``doc_id``
are treated as one document. Rows with a null id are fingerprinted but not grouped. Empty input produces empty output.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from itemlake.llm import arrays
from itemlake.llm.components import connected_components
from itemlake.llm.corpus import unique_column_name
from itemlake.llm.hamming_join import find_spanning_edges
from itemlake.llm.texts import NON_SPACE, Words, map_text_slices
from itemlake.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, the bitwise strict majority of the shingles' XXH64 hashes."""
    return docs.select(
        "doc_id",
        map_text_slices(lambda texts: _simhash(texts, shingle_words), "long").alias(
            "fingerprint"
        ),
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. They are deduplicated before the
    join, so a group of exact duplicates contributes one row regardless of its size.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    with_id = fingerprints.filter(F.col("doc_id").isNotNull())
    vertices = materialize(
        with_id.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("id"))
    )
    components = connected_components(
        find_spanning_edges(vertices, max_distance)
    ).withColumnRenamed("high", "id")
    groups = vertices.join(components, "id", "left").select(
        "fingerprint", F.coalesce("low", "id").alias("component_id")
    )
    component_id = F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias(
        "component_id"
    )
    return fingerprints.join(groups, "fingerprint", "left").select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row with the minimum id from each near-duplicate group, plus all rows with a null id.

    Ties between rows with the same id are broken by text, then by the remaining columns cast to a string.
    """
    duplicates = (
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("doc_id")
        .agg(F.max("component_id"))
    )
    duplicates = duplicates.toDF("doc_id", "component_id").filter(
        "component_id < doc_id"
    )
    tiebreak_col = unique_column_name(docs, "copy")
    dedup_window = Window.partitionBy("doc_id").orderBy("text", F.col(tiebreak_col))
    deduplicated = (
        docs.filter(F.col("doc_id").isNotNull())
        .join(materialize(duplicates.select("doc_id")), "doc_id", "left_anti")
        .withColumn(tiebreak_col, F.struct("*").dropFields("text").cast("string"))
        .withColumn(tiebreak_col, F.row_number().over(dedup_window))
        .filter(F.col(tiebreak_col) == 1)
        .drop(tiebreak_col)
    )
    return docs.filter(F.col("doc_id").isNull()).unionByName(deduplicated)


def _simhash(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(texts, NON_SPACE, lower=True)
    data, offsets = arrays.flatten_bytes(words.spaced())
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    row_idx, start_word = arrays.expand_ranges(words.first[:-1], n_shingles)
    end_word = np.minimum(start_word + shingle_words, words.first[row_idx + 1])
    buffer = data.tobytes()
    bounds = zip(offsets[start_word].tolist(), (offsets[end_word] - 1).tolist())
    hashes = np.array(
        [xxh64_intdigest(buffer[start:end], HASH_SEED) for start, end in bounds],
        np.uint64,
    )

    # A per-text histogram of each hash byte gives the counts for all eight of its bits in one pass.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.int64)
    bit_counts = [
        np.bincount(row_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1)
        .view(np.int64)
        .ravel()
    )

"""Report queries that run each operator on the full tables in a dataset directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemlake.llm import (
    byte_bpe,
    decontamination,
    html_extraction,
    licenses,
    mixing,
    quality_classifier,
    quality_rules,
    simhash,
    substring_dedup,
    token_alignment,
    token_counts,
    warc,
)
from itemlake.llm.corpus import load
from itemlake.llm.tokenizer_files import ByteLevelTokenizer, SentencePieceTokenizer
from itemlake.scratch import scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
N_FOLDS = 5
MIN_QUALITY_SCORE = 0.3


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the matched item ids."""
    hits = decontamination.find_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return hits.select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of licence names in each document, and the labels of all licences it names or quotes."""
    return licenses.scan_licenses(load(spark, data_dir, "documents")).select(
        *("doc_id", "n_words"),
        F.size("names").cast("long").alias("n_base"),
        F.array_min("names.first_word").alias("first_word"),
        F.array_max("names.first_word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("names.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal, and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's substrings of 50+ bytes that duplicate an earlier one, and hash the remaining text."""
    return substring_dedup.find_repeats(load(spark, data_dir, "documents")).select(
        *("doc_id", "n_bytes"),
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document in a mix of 150% of the corpus, with at most two epochs per source."""
    docs = load(spark, data_dir, "documents")
    usage = mixing.mix_sources(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    ).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and log probability under the default vocabulary."""
    return token_counts.count_tokens(
        load(spark, data_dir, "documents"),
        token_counts.UnigramModel.from_sentencepiece(),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = html_extraction.extract_main_text(load(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned quality rules."""
    docs = load(spark, data_dir, "documents")
    results = quality_rules.evaluate_quality(
        docs, quality_rules.fit_quality_rules(docs, load(spark, data_dir, "labels"))
    )
    return results.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained with one of five folds held out."""
    docs = load(spark, data_dir, "documents")
    model = quality_classifier.fit_quality_classifier(
        docs, load(spark, data_dir, "labels").filter(~_is_held_out())
    )
    return quality_classifier.score_quality(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the scratch directory and read the records back."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_archives(warc.page_chunks(load(spark, data_dir, "pages")), archive_dir)
    records = warc.list_records(warc.read_chunks(spark, archive_dir, with_data=False))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, and hashes of the token ids and the decoded text."""
    vocabulary = byte_bpe.BytePairVocabulary.from_rank_file()
    return byte_bpe.encode(load(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.expr("replace(btrim(to_json(ids), '[]'), ',', ' ')"), 256).alias(
            "ids_sha256"
        ),
        F.sha2(byte_bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def tokenizer_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's byte-level to SentencePiece token alignment, and score its links by frequency."""
    tokenizers = ByteLevelTokenizer.from_file(), SentencePieceTokenizer.from_file()
    summaries = token_alignment.summarise_alignments(
        load(spark, data_dir, "documents"), *tokenizers
    )
    return token_alignment.score_links(summaries).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)
